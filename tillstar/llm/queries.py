"""Queries that run the operators with standard settings, as functions of ``(spark, data_dir)``.

Each query reads full tables from a data directory (:mod:`.tables`) and reports on every row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import bpe, language, packing, quality, toxicity, url_filter, warc
from tillstar.llm.exact_dedup import find_duplicates_in_files
from tillstar.llm.near_dedup import find_near_duplicates
from tillstar.llm.tables import documents_path, read_documents, read_labels, read_pages
from tillstar.llm.tokenizing import ID_TYPE, Encoder, tokenizer_path
from tillstar.sources.files import escape_glob
from tillstar.sources.scratch import temporary_workspace

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7

# Each rule is (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the site rules, falling back to the blocklist patterns."""
    sites = _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    blocklist = [
        (url_filter.BLOCK, pattern) for pattern in url_filter.BLOCKED_SITE_PATTERNS
    ]
    patterns = _create_literal_df(spark, blocklist, "verdict", "pattern")
    rules = url_filter.site_rules(sites).union(url_filter.pattern_rules(patterns))
    return url_filter.evaluate_urls(read_pages(spark, data_dir), rules)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace."""
    return find_duplicates_in_files(spark, documents_path(data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    return pack(read_documents(spark, data_dir)).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    with temporary_workspace(spark) as folder:
        warc.write_archives(read_pages(spark, data_dir), folder)
        records = warc.describe_records(warc.read_chunks(spark, escape_glob(folder)))
    return records.drop("record_id", "url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality filter."""
    docs = read_documents(spark, data_dir)
    return quality.evaluate_quality(
        docs, quality_model(docs, read_labels(spark, data_dir))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.ByteBpe(tokenizer_path(BYTE_VOCABULARY))
    encoded = bpe.encode_texts(read_documents(spark, data_dir), vocabulary)
    return bpe.decode_texts(encoded, vocabulary).select(
        "doc_id",
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "abuse",
        "quotation",
        F.concat_ws(" ", "terms").alias("terms"),
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a model of trusted documents (labelled ``quality`` 1) against the full corpus."""
    return quality.fit_quality_model(
        quality.sample_trusted_documents(docs, labels), docs
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences matching the corpus's source mixture and return the pieces."""
    encoder = Encoder(tokenizer_path(PACKING_VOCABULARY))
    return packing.pack_documents(docs, encoder, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    structs = (
        F.struct(*(F.lit(v).alias(name) for v, name in zip(row, columns)))
        for row in rows
    )
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
