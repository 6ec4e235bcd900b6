"""Check that task count, not task size, grows with the input and that shuffles stay minimal."""

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, physical_plan, force_execution
from tillstar import session
from tillstar.operators.prefilter import might_contain
from tillstar.plans.registry import all_plans
from tillstar.session import overriding
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_star
from tillstar.streaming.lines import track_kpi_cards, track_monthly_revenue
from tillstar.streaming.replay import replay_tables

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def star(spark, medium_dir):
    return read_star(spark, medium_dir)


@pytest.fixture
def largest_share(spark, medium_dir, star, measure, monkeypatch):
    """Return a function giving the maximum fraction of a plan's largest shuffle read by one task.

    The target partition size is set to a quarter of the star schema's estimated size.
    """
    total_bytes = sum(map(session.estimated_bytes, star.tables().values()))
    monkeypatch.setattr(session, "PARTITION_BYTES", total_bytes // 4)

    def measure_max_share(plan_name):
        with overriding(spark, SINGLE_PARTITION_CONF):
            task_metrics = measure(
                lambda: force_execution(all_plans()[plan_name](spark, medium_dir))
            )
            assert session.shuffle_partitions(spark) == 1
        largest_stage = (
            task_metrics.groupby("stage")
            .received.agg(["max", "sum"])
            .nlargest(1, "sum")
            .iloc[0]
        )
        return largest_stage["max"] / largest_stage["sum"]

    return measure_max_share


def test_sizing_preserves_finer_session_partition_settings(spark, star):
    finer_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.files.maxPartitionBytes": "65536",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    }
    expected = to_multiset(star.regions)
    with overriding(spark, finer_conf), session.sized_for(star.order_items):
        assert {name: spark.conf.get(name) for name in finer_conf} == finer_conf
        assert ", 50)" in physical_plan(star.regions.distinct())
        assert to_multiset(star.regions.distinct()) == expected


def test_recommendations_parallelism_scales_with_input_size(largest_share):
    assert largest_share("product_recommendations") < 0.5


def test_prefilter_avoids_per_row_page_copy(spark):
    filtered_df = spark.range(1000).filter(
        might_contain(spark.range(0, 1000, 10), "id")
    )
    assert (
        "substring"
        not in physical_plan(filtered_df).split("Filter", 1)[1].splitlines()[0]
    )
    assert {row.id for row in filtered_df.collect()} >= set(range(0, 1000, 10))


def test_read_after_large_upsert_avoids_shuffling_unchanged_rows(
    spark, measure, tmp_path
):
    with TableStore(spark, str(tmp_path)).transaction() as store:
        store.replace("rows", spark.range(50_000).selectExpr("id", "0 AS version"))
        store.upsert(
            "rows", spark.range(0, 50_000, 50).selectExpr("id", "1 AS version"), ["id"]
        )
    with overriding(spark, NO_BROADCAST_CONF):
        assert (
            measure(lambda: force_execution(store.read("rows"))).shuffled.sum() < 10_000
        )
        assert to_multiset(
            store.read("rows").groupBy("version").count()
        ) == to_multiset([(0, 49_000), (1, 1000)])


def test_churn_risk_parallelism_scales_with_input_size(largest_share):
    assert largest_share("churn_risk") < 0.5


def test_kpi_state_input_is_sorted_by_order_id(star, tmp_path):
    replay_tables(
        [star.order_items],
        lambda stream_df: track_kpi_cards(stream_df, star, str(tmp_path)),
        1,
    )
    files = list(tmp_path.glob("handover/batches/*/*.parquet"))
    ids_per_file = [
        pq.read_table(file)["order_id"].drop_null().to_pylist() for file in files
    ]
    assert any(ids_per_file) and all(ids == sorted(ids) for ids in ids_per_file)


def test_frequent_baskets_parallelism_scales_with_input_size(largest_share):
    assert largest_share("frequent_baskets") < 0.5


def test_entities_without_sales_parallelism_scales_with_input_size(largest_share):
    assert largest_share("entities_without_sales") < 0.5


def test_product_pairs_parallelism_scales_with_input_size(largest_share):
    assert largest_share("product_pairs") < 0.5


def test_monthly_state_input_is_sorted_by_month(star, tmp_path):
    work_dir = str(tmp_path)
    replay_tables(
        [star.order_items],
        lambda stream_df: track_monthly_revenue(stream_df, star, work_dir),
        1,
    )
    files = list(tmp_path.glob("handover/batches/*/*.parquet"))
    months_per_file = [pq.read_table(file)["month"].to_pylist() for file in files]
    assert any(months_per_file) and all(
        months == sorted(months) for months in months_per_file
    )
