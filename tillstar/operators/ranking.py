"""Exact ranks, running totals and ntiles without a single-partition sort.

A global window over all customers runs in one task, and a window partitioned by segment runs in
three. This module range-partitions the sort key using sampled splitters, applies the window within
each range, and adds the totals of the preceding ranges as an offset.

Splitters are sampled by row hash, so they are deterministic across plan branches and task retries.
The functions can therefore stay lazy and be used in views. They scan their input several times, so
pass a materialized table where possible.

Sort keys are SQL expressions in ascending order. Negate a numeric key to sort descending.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.sampling import hash_to_unit_interval
from tillstar.session import shuffle_partitions

RANGES_PER_PARTITION = 8
# Caps the splitter count, which bounds the size of every table broadcast in this module.
MAX_SPLITTERS = 1 << 18
_STEPS_PER_FENCE = 4


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each ``name: expression`` in ``totals``, including the current row.

    ``order`` must be unique within each ``within`` group, and no key may be null.
    """
    ranged_df = _with_range_id(
        df.withColumn("_key", F.expr(_struct_sql([*within, *order])))
    )
    partition_cols = [*within, "_range"]

    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that span a splitter need an offset, so there is at most one row per splitter.
    offsets_df = (
        ranged_df.groupBy(*partition_cols)
        .agg(*(F.expr(f"sum({value})").alias(name) for name, value in totals.items()))
        .select(
            *partition_cols,
            F.count("*").over(offset_window).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in totals)
            ).alias("_offset"),
        )
        .filter("_earlier > 0")
    )
    running_window = Window.partitionBy(*partition_cols).orderBy(*map(F.expr, order))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (
            F.expr(f"sum({value})").over(running_window)
            + F.expr(f"coalesce(_offset.{name}, 0)")
        ).alias(name)
        for name, value in totals.items()
    ]
    return ranged_df.join(F.broadcast(offsets_df), partition_cols, "left").select(
        *df.columns, *running_totals
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, like ``row_number``."""
    return with_running_totals(df, order, {name: "1"}, within)


def with_boundary_count(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    within: Sequence[str],
    chunk_size: int,
    num_boundaries: int,
) -> DataFrame:
    """Add the number of chunk boundaries preceding each row, counted across all groups.

    Each group is split into chunks of ``chunk_size`` rows. ``num_boundaries`` is the total number
    of boundaries, at most ``MAX_SPLITTERS``. Only the sort keys are shuffled.
    """
    if not num_boundaries:
        return df.withColumn(name, F.lit(0))
    sort_key = F.expr(_struct_sql([*within, *order]))
    boundaries_df = with_row_number(df, order, "_position", within).filter(
        f"_position > 1 AND (_position - 1) % {chunk_size} = 0"
    )
    ranged_df = _assign_ranges(
        df.withColumn("_key", sort_key),
        boundaries_df.select(sort_key.alias("_key")),
        num_boundaries,
    )
    return ranged_df.select(*df.columns, F.col("_range").alias(name))


def with_ranks(
    df: DataFrame,
    value: str,
    row_id: str,
    group: str,
    overall: str,
    dense_in_group: str,
) -> DataFrame:
    """Add the global ``rank`` by ``value`` and the ``dense_rank`` within each group.

    ``group`` must be a column with low, fixed cardinality. Each splitter gets its own range, and a
    frequent value is almost certain to be sampled as a splitter. All rows in such a range are
    tied, so they can be salted across any number of tasks.
    """
    num_splitters = _splitter_count(df)
    keyed_df = df.withColumn("_key", F.expr(_struct_sql([value, "0"])))
    # With splitters (value, 0) and (value, 1), each odd-numbered range holds exactly one value.
    splitters_df = _sample_keys(keyed_df, row_id, num_splitters).select(
        F.expr(f"explode(array(_key, {_struct_sql(['_key.k0', '1'])}))").alias("_key")
    )
    ranged_df = _assign_ranges(keyed_df, splitters_df, 2 * num_splitters).selectExpr(
        *df.columns,
        "_key.k0 AS _value",
        "_range",
        f"if(_range % 2 = 1, pmod(hash({row_id}), {num_splitters}), 0) AS _salt",
    )

    def offset_window(*partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy("_range")
        return window.rangeBetween(Window.unboundedPreceding, -1)

    def local_window(*partition_cols: str):
        return Window.partitionBy("_range", "_salt", *partition_cols).orderBy("_value")

    offsets_df = (
        ranged_df.groupBy("_range", group)
        .agg(F.count("*").alias("_rows"), F.count_distinct("_value").alias("_values"))
        .select(
            "_range",
            group,
            F.coalesce(F.sum("_rows").over(offset_window()), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum("_values").over(offset_window(group)), F.lit(0)).alias(
                "_values"
            ),
        )
    )
    return (
        ranged_df.join(F.broadcast(offsets_df), ["_range", group], "left")
        .withColumn(overall, F.rank().over(local_window()) + F.col("_rows"))
        .withColumn(
            dense_in_group, F.dense_rank().over(local_window(group)) + F.col("_values")
        )
        .select(*df.columns, overall, dense_in_group)
    )


def with_ntiles(
    df: DataFrame, measures: Mapping[str, str], row_id: str, num_tiles: int
) -> DataFrame:
    """Add ``ntile(num_tiles)`` for each ``name: numeric expression`` in ``measures``.

    Ties are broken by ``row_id``. Rows with a null measure are excluded from that ordering and get
    a null tile. The full table is never shuffled: only the few ranges containing a tile boundary
    are sorted, to find each tile's last key, and every row is then compared with those keys.
    """
    measure_indexes = range(len(measures))
    # A composite (measure, value, id) key lets all measures be processed in the same passes.
    keyed_df = df.withColumns(
        {
            name: F.expr(
                _struct_sql([str(index), f"CAST({value} AS decimal(22,4))", row_id])
            )
            for index, (name, value) in enumerate(measures.items())
        }
    )
    exploded_df = keyed_df.select(F.explode(F.array(*measures)).alias("_key"))
    ranged_df = _with_range_id(exploded_df.filter("_key.k1 IS NOT NULL")).selectExpr(
        "*", "_key.k0 AS _measure"
    )

    measure_window = Window.partitionBy("_measure")
    tile_end_sql = (
        f"tile * (_total div {num_tiles}) + least(tile, _total % {num_tiles})"
    )
    local_ends_sql = f"transform(sequence(1, {num_tiles - 1}), tile -> {tile_end_sql} - (_through - _rows))"
    boundary_ranges_df = (
        ranged_df.groupBy("_measure", "_range")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(measure_window.orderBy("_range")))
        .withColumn("_total", F.sum("_rows").over(measure_window))
        .selectExpr(
            "_measure",
            "_range",
            f"filter({local_ends_sql}, at -> at >= 1 AND at <= _rows) AS _ends",
        )
        .filter("size(_ends) > 0")
    )
    range_window = Window.partitionBy("_measure", "_range").orderBy(
        "_key.k1", "_key.k2"
    )
    boundary_aggs = [
        f"collect_list(if(_measure = {index}, _key, NULL))" for index in measure_indexes
    ]
    boundary_keys_df = (
        ranged_df.join(F.broadcast(boundary_ranges_df), ["_measure", "_range"])
        .withColumn("_position", F.row_number().over(range_window))
        .filter("array_contains(_ends, _position)")
        .agg(F.expr(_struct_sql(boundary_aggs)))
    )

    def build_ntile_sql(index: int, name: str) -> str:
        boundary_checks = [
            f"if(get(_last.k{index}, {tile}) < {name}, 1, 0)"
            for tile in range(num_tiles - 1)
        ]
        return (
            f"if({name}.k1 IS NULL, NULL, 1 + {' + '.join(boundary_checks)}) AS {name}"
        )

    ntile_exprs = map(build_ntile_sql, measure_indexes, measures)
    return keyed_df.withColumn("_last", boundary_keys_df.scalar()).selectExpr(
        *df.columns, *ntile_exprs
    )


def _struct_sql(fields: Sequence[str]) -> str:
    return f"struct({', '.join(f'{field} AS k{index}' for index, field in enumerate(fields))})"


def _splitter_count(df: DataFrame) -> int:
    return min(
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SPLITTERS
    )


def _with_range_id(keyed_df: DataFrame) -> DataFrame:
    """Add ``_range`` to rows with a unique ``_key``."""
    num_splitters = _splitter_count(keyed_df)
    return _assign_ranges(
        keyed_df, _sample_keys(keyed_df, "_key", num_splitters), num_splitters
    )


def _sample_keys(keyed_df: DataFrame, row_id: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` keys deterministically, regardless of partitioning."""
    row_count = keyed_df.agg(F.count("*")).scalar()
    return (
        keyed_df.select("_key", hash_to_unit_interval(row_id).alias("_draw"))
        .filter(F.col("_draw") * row_count < 2 * sample_size)
        .orderBy("_draw", "_key")
        .limit(sample_size)
    )


def _assign_ranges(
    keyed_df: DataFrame, splitters_df: DataFrame, num_splitters: int
) -> DataFrame:
    """Add ``_range``, the number of splitters less than or equal to ``_key``.

    The binary search is unrolled into one projection per step, which Spark compiles into a single
    loop body. A higher-order array function would be interpreted. Planning time doubles with each
    chained projection, so a one-element ``explode`` acts as an optimization fence every few steps.
    """
    sorted_splitters_df = splitters_df.agg(F.sort_array(F.collect_set("_key")))
    search_df = keyed_df.withColumns(
        {"_splitters": sorted_splitters_df.scalar(), "_range": F.lit(0)}
    )
    for bit in reversed(range(num_splitters.bit_length())):
        step = 1 << bit
        advance_condition = f"get(_splitters, _range + {step - 1}) <= _key"
        next_range = F.expr(f"_range + if({advance_condition}, {step}, 0)")
        if bit % _STEPS_PER_FENCE == _STEPS_PER_FENCE - 1:
            next_range = F.explode(F.array(next_range))
        search_df = search_df.withColumn("_range", next_range)
    return search_df.drop("_splitters")
