"""Command line: ``python -m tillstar.llm REPORT DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstar.llm import queries
from tillstar.session import build_session

REPORTS = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.document_quality,
    queries.document_languages,
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.bpe_round_trip,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillstar.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "data_dir", help="a folder with documents, labels and pages"
        )
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.report(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
