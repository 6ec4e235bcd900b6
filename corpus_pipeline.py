"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the data directory. All stages except the last filter ``docs`` and preserve all of
its columns, regardless of their names. Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import exact_dedup, language, near_dedup, quality, queries
from tillstar.llm.selection import filter_documents
from tillstar.llm.tables import read_documents, read_labels
from tillstar.session import build_session
from tillstar.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to those labelled high quality."""
    return quality.filter_by_quality(
        docs, queries.quality_model(docs, read_labels(spark, sf_dir))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are not confidently classified as one of the languages in ``lang``.

    Rows with a null ``lang`` are excluded from training only. Texts with no letters are always
    dropped.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate ignoring whitespace. Keep one row per group: longest text, then smallest id."""
    return filter_documents(docs, exact_dedup.find_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words are not clustered."""
    return filter_documents(docs, near_dedup.find_near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    All rows are packed. Null text is treated as empty, and a null source as a regular source.
    """
    return queries.pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
