"""Helpers for building test data and comparing results. All names and places are fictional."""

import csv
import io
import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from tillstar import Star
from tillstar.schema import CELLS, CSV_HEADERS, DEFAULT_REGIONS, TABLES

FEED_COLUMNS = {
    "record_no": "bigint",
    "received_at": "timestamp",
    **dict.fromkeys(CELLS, "string"),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(22,4)": pa.decimal128(22, 4),
}


def make_arrow_table(columns, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, **columns):
    return spark.createDataFrame(make_arrow_table(columns, rows))


def line(number, **overrides):
    """Build a valid feed row, with optional field overrides."""
    return {
        "record_no": number,
        "received_at": datetime(2025, 3, 6, 23, 30, tzinfo=UTC),
        "row_id": str(number),
        "order_id": "O-1",
        "order_date": "05/03/2025",
        "ship_date": "08/03/2025",
        "ship_mode": "Same Day",
        "customer_id": "C-1",
        "customer_name": "Ada Park",
        "segment": "Consumer",
        "country": "Testland",
        "city": "Millbrook",
        "state": "Northshire",
        "postal_code": "5401",
        "region_name": "East",
        "product_id": "P-1",
        "category": "Furniture",
        "sub_category": "Chairs",
        "product_name": "Task Chair",
        "sales": "10",
    } | overrides


def make_feed_df(spark, rows):
    return make_df(spark, rows, **FEED_COLUMNS)


def csv_text(rows, columns=CELLS, **dialect):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(CSV_HEADERS.get(column, column) for column in columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def write_files(folder, contents_by_name):
    folder.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def order(
    order_id, customer_id="C-1", day="2024-01-15", region_id=2, state="Northshire"
):
    order_date = date.fromisoformat(day)
    address = ("Testland", "Millbrook", state, "05401")
    return (
        order_id,
        customer_id,
        order_date,
        order_date,
        "Same Day",
        *address,
        region_id,
    )


def make_star(spark, orders, order_items, customers=("C-1",), products=("P-1",)):
    """Build a star schema from :func:`order` rows and ``(order_id, product_id, sales)`` items."""
    rows = {
        "regions": DEFAULT_REGIONS.items(),
        "customers": [(key, "Ada Park", "Consumer") for key in customers],
        "products": [(key, "Task Chair", "Furniture", "Chairs") for key in products],
        "orders": orders,
        "order_items": [
            (n, o, p, Decimal(sales)) for n, (o, p, sales) in enumerate(order_items, 1)
        ],
    }
    return Star(
        **{table: make_df(spark, rows[table], **TABLES[table]) for table in TABLES}
    )


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def collect_star_tables(star):
    return {
        name: to_multiset(star[name].select(*columns))
        for name, columns in TABLES.items()
    }


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def force_execution(df):
    df.write.format("noop").mode("append").save()


def collect_task_metrics(spark, folder, action):
    """Run ``action``, logging Spark events to ``folder``, and return a row of metrics per task."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    def extract_metrics(event):
        metrics = event["Task Metrics"]
        return {
            "stage": event["Stage ID"],
            "scanned": metrics["Input Metrics"]["Records Read"],
            "received": metrics["Shuffle Read Metrics"]["Total Records Read"],
            "shuffled": metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            "shuffled_bytes": metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
            "stored_bytes": metrics["Output Metrics"]["Bytes Written"],
        }

    with (folder / "events").open() as events:
        return pd.DataFrame(
            extract_metrics(json.loads(line))
            for line in events
            if "Task Metrics" in line
        )
