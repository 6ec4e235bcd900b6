"""Test streaming jobs with out-of-order data and crashes. The malformed rows are synthetic."""

import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_multiset,
    collect_as_dict,
    csv_text,
    make_feed_df,
    line,
    order,
    make_star,
    write_files,
)
from tillstar.operators.kpis import kpi_summary, monthly_revenue
from tillstar.session import overriding
from tillstar.sources import files
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_star, build_region_lookup
from tillstar.streaming import feed as feed_jobs
from tillstar.streaming import intake, lines


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    def add_to_inbox(df, inbox="inbox"):
        df.coalesce(1).write.parquet(str(tmp_path / inbox), "append")
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / inbox))

    return add_to_inbox


@pytest.fixture
def crash(monkeypatch):
    """Inject a failure just before or after a job commits its tables, then restart the job."""
    original_publish = files.publish_text

    def crash_and_restart(start_job, committed):
        def failing_publish(*args):
            if committed:
                original_publish(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "publish_text", failing_publish)
            start_job().awaitTermination()
        start_job().awaitTermination()

    return crash_and_restart


@pytest.mark.parametrize("committed", [False, True])
def test_quality_monitor_deduplicates_across_crash(
    spark, folder, deliver, crash, committed
):
    job = partial(
        feed_jobs.monitor_quality, regions=build_region_lookup(spark), folder=folder
    )
    crash(
        partial(
            job, deliver(make_feed_df(spark, [line(1), line(1), line(2, city="NA")]))
        ),
        committed,
    )
    job(deliver(make_feed_df(spark, [line(1), line(3)]))).awaitTermination()
    (metrics,) = TableStore(spark, folder).read(feed_jobs.DAILY_QUALITY).collect()
    assert (metrics.received_day, metrics.row_count, metrics.missing_rows) == (
        date(2025, 3, 6),
        3,
        1,
    )


def test_correction_retracts_previous_version(spark, folder, deliver):
    def get_daily_revenue_after(row):
        stream = deliver(make_feed_df(spark, [row]))
        feed_jobs.track_daily_revenue(
            stream, build_region_lookup(spark), folder
        ).awaitTermination()
        return to_multiset(TableStore(spark, folder).read(feed_jobs.DAILY_REVENUE))

    assert get_daily_revenue_after(line(1)) == to_multiset(
        [(date(2025, 3, 5), "East", 1, 10, 0)]
    )
    corrected = to_multiset([(date(2025, 2, 26), "East", 1, 4, 1)])
    assert (
        get_daily_revenue_after(line(3, row_id="1", order_date="26/2/2025", sales="4"))
        == corrected
    )
    assert get_daily_revenue_after(line(2, row_id="1", sales="99")) == corrected


def test_monthly_revenue_matches_view_after_each_batch(spark, folder, deliver, crash):
    orders = [
        order("O-1", day="2024-02-01"),
        order("O-2", day="2024-02-20"),
        order("O-old"),
    ]
    order_items = [
        ("O-1", "P-1", 1),
        ("O-1", "P-1", 2),
        ("O-2", "P-1", 4),
        ("O-old", "P-1", 8),
    ]
    star = make_star(spark, orders, order_items)
    for batch_filter, cumulative_filter in (("= 1", "= 1"), ("> 1", "> 0")):
        stream = deliver(star.order_items.filter(f"order_item_id {batch_filter}"))
        crash(
            partial(lines.track_monthly_revenue, stream, star, folder), committed=True
        )
        ingested_star = star.replace(
            order_items=star.order_items.filter(f"order_item_id {cumulative_filter}")
        )
        stored_df = TableStore(spark, folder).read(lines.MONTHLY_REVENUE)
        assert to_multiset(stored_df) == to_multiset(monthly_revenue(ingested_star))


def test_small_batch_joins_tables_too_large_to_broadcast(
    spark, medium_dir, folder, deliver
):
    star = read_star(spark, medium_dir)
    sample_star = star.replace(
        order_items=star.order_items.orderBy("order_item_id").limit(20)
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        lines.track_kpi_cards(
            deliver(sample_star.order_items), star, folder
        ).awaitTermination()
    cards_df = TableStore(spark, folder).read(lines.KPI_CARDS)
    assert to_multiset(cards_df.drop("revenue")) == to_multiset(
        kpi_summary(sample_star)
    )


def test_headers_and_lines_match_regardless_of_arrival_order(spark, folder, deliver):
    star = make_star(
        spark, [order("A"), order("B")], [("A", "P-1", 1), ("B", "P-1", 2)]
    )

    def get_statuses_after(header_order_id, item_order_id):
        header_stream = deliver(
            star.orders.filter(f"order_id = '{header_order_id}'"), "headers"
        )
        item_stream = deliver(
            star.order_items.filter(f"order_id = '{item_order_id}'"), "lines"
        )
        lines.match_orders(header_stream, item_stream, folder).awaitTermination()
        return collect_as_dict(
            TableStore(spark, folder).read(lines.ORDER_TOTALS), "order_id", "status"
        )

    assert get_statuses_after("A", "B") == {"A": "no_lines", "B": "no_header"}
    assert get_statuses_after("B", "A") == {"A": "matched", "B": "matched"}


def test_exports_are_ingested_exactly_once_regardless_of_age(
    spark, folder, tmp_path, crash
):
    text = csv_text([line(1), line(2, sales="?")])
    inbox = write_files(tmp_path / "inbox", {"monday [1].csv": text})
    job = partial(intake.watch_exports, inbox, build_region_lookup(spark), folder)
    crash(job, committed=True)
    write_files(tmp_path / "inbox", {"from the archive.csv": text})
    os.utime(tmp_path / "inbox" / "from the archive.csv", (10**9, 10**9))
    job().awaitTermination()
    report = intake.intake_report(TableStore(spark, folder))
    assert to_multiset(report) == to_multiset(
        [(intake.FIRST_SYNTHETIC_ID + n, 2, 0, 1, 1, 10) for n in (0, 1)]
    )


def test_explicit_and_synthetic_file_ids_do_not_collide(spark, folder, tmp_path):
    def ingest(filename):
        inbox = write_files(tmp_path / "inbox", {filename: csv_text([line(1)])})
        intake.watch_exports(
            inbox, build_region_lookup(spark), folder
        ).awaitTermination()

    ingest("file_id=2.csv")
    ingest("monday.csv")
    ingest("file_id=3.csv")
    with pytest.warns(UserWarning, match="_unfinished.csv"):
        ingest("_unfinished.csv")
    report = collect_as_dict(
        intake.intake_report(TableStore(spark, folder)), "file_id", "record_count"
    )
    assert report == {2: 1, 3: 1, intake.FIRST_SYNTHETIC_ID: 1}


@pytest.mark.parametrize("committed", [False, True])
def test_product_name_counts_ignore_duplicates_across_batches(
    spark, folder, deliver, crash, committed
):
    def get_names_after(*line_ids):
        rows = [line(n, product_name="Odd" if n % 2 else "Even") for n in line_ids]
        crash(
            partial(
                feed_jobs.track_product_names,
                deliver(make_feed_df(spark, rows)),
                folder,
            ),
            committed,
        )
        return to_multiset(TableStore(spark, folder).read(feed_jobs.PRODUCT_NAMES))

    assert get_names_after(3, 3, 4, 6) == to_multiset([("P-1", "Even", 2, 3, 2)])
    assert get_names_after(3, 4, 4, 1) == to_multiset([("P-1", "Odd", 2, 4, 2)])


@pytest.mark.parametrize("moved", [False, True])
def test_batch_is_delivered_exactly_once_across_crash(
    spark, folder, deliver, monkeypatch, moved
):
    original_move = files.move

    def failing_move(*args):
        if moved:
            original_move(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move", failing_move)
        feed_jobs.track_product_names(deliver(make_feed_df(spark, [line(1)])), folder)
    stream = deliver(make_feed_df(spark, [line(1), line(2)]))
    feed_jobs.track_product_names(stream, folder).awaitTermination()
    assert (
        TableStore(spark, folder).read(feed_jobs.PRODUCT_NAMES).first().total_rows == 2
    )


def test_order_spanning_batches_is_counted_once_across_crashes(
    spark, folder, deliver, crash
):
    order_items = [("O-1", "P-1", 1), ("O-1", "P-1", 2), ("O-2", "P-1", 4)]
    star = make_star(spark, [order("O-1"), order("O-2", day="2023-05-01")], order_items)
    for batch_filter, committed in (("= 1", False), ("> 1", True)):
        stream = deliver(star.order_items.filter(f"order_item_id {batch_filter}"))
        crash(partial(lines.track_customer_value, stream, star, folder), committed)
    assert to_multiset(
        TableStore(spark, folder).read(lines.CUSTOMER_VALUE)
    ) == to_multiset(
        [("C-1", "Consumer", 3, 2, 7, date(2023, 5, 1), date(2024, 1, 15))]
    )


def test_small_batch_does_not_scan_previously_counted_ids(
    spark, medium_dir, folder, deliver, measure
):
    star = read_star(spark, medium_dir)

    def measure_scan(batch_df):
        job = partial(lines.track_customer_value, deliver(batch_df), star, folder)
        return measure(lambda: job().awaitTermination()).scanned.sum()

    single_line_df = star.order_items.orderBy("order_item_id").limit(1)
    baseline_scan = measure_scan(single_line_df)
    measure_scan(star.order_items)
    assert measure_scan(single_line_df) == baseline_scan


def test_running_job_processes_new_lines(spark, folder, deliver):
    star = make_star(spark, [order("O-1")], [("O-1", "P-1", 1)])
    trigger = {"processingTime": "0 seconds"}
    job = lines.track_kpi_cards(deliver(star.order_items), star, folder, trigger)
    deliver(star.order_items)
    for query in job:
        query.processAllAvailable()
    job.stop()
    cards = TableStore(spark, folder).read(lines.KPI_CARDS).first()
    assert (cards.total_revenue, cards.total_orders) == (2, 1)


def make_single_line_orders(spark, count):
    orders = [order(f"O-{n}", f"C-{n % 50}") for n in range(count)]
    order_items = [(f"O-{n}", "P-1", 1) for n in range(count)]
    return make_star(spark, orders, order_items, [f"C-{n}" for n in range(50)])


@pytest.mark.parametrize("track", [lines.track_monthly_revenue, lines.track_kpi_cards])
def test_state_store_packs_multiple_ids_per_row(spark, folder, deliver, track):
    star = make_single_line_orders(spark, 5000)
    job = track(deliver(star.order_items), star, folder)
    job.awaitTermination()
    state_operators = [
        op for progress in job.second.recentProgress for op in progress.stateOperators
    ]
    assert 10 < sum(op.numRowsUpdated for op in state_operators) < 100
