"""Prefix scans over per-block aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 256


def with_prefix_aggregates(
    blocks_df: DataFrame,
    group: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``<name>_before``, the sum or maximum of a column over the group's preceding blocks.

    ``blocks_df`` has one row per ``group`` and ``block`` number. For the first block, sums are 0
    and maxima are null. Runs of ``fan_out`` blocks are scanned in parallel and only their
    aggregates are combined in a single task, so the scan tolerates heavily skewed groups.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy(group, "_run").orderBy("block").rowsBetween(*preceding_frame)
    )
    cross_run_window = (
        Window.partitionBy(group).orderBy("_run").rowsBetween(*preceding_frame)
    )

    df = blocks_df.withColumn("_run", F.expr(f"block div {fan_out}"))
    run_prefixes_df = (
        df.groupBy(group, "_run")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            group,
            "_run",
            *(
                agg_func(name).over(cross_run_window).alias(f"_{name}")
                for name, agg_func in agg_funcs.items()
            ),
        )
    )
    prefix_exprs = {
        **{
            name: F.zeroifnull(f"_{name}")
            + F.zeroifnull(F.sum(name).over(local_window))
            for name in sums
        },
        **{
            name: F.greatest(f"_{name}", F.max(name).over(local_window))
            for name in maxima
        },
    }
    return df.join(run_prefixes_df, [group, "_run"]).select(
        *blocks_df.columns,
        *(expr.alias(f"{name}_before") for name, expr in prefix_exprs.items()),
    )
