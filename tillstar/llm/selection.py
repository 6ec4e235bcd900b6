"""Filter a table of documents using per-document keep/drop verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.prefilter import might_contain
from tillstar.sources.scratch import materialize


def filter_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``doc_id`` is ``kept`` in ``verdicts``, preserving all columns.

    Only candidates for removal are shuffled. An id with multiple verdicts is retained if any keeps
    it, and id matching is null-safe. Rows with the same id and text are deduplicated.
    """
    id_type = docs.schema["doc_id"].dataType
    flagged_ids = materialize(
        verdicts.groupBy(F.col("doc_id").cast(id_type).alias("doc_id"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
        .filter("NOT kept OR n > 1")
    )
    is_drop_candidate = might_contain(flagged_ids, "doc_id")
    rejected_ids = flagged_ids.filter("NOT kept").select("doc_id")
    retained_docs = (
        docs.filter(is_drop_candidate)
        .join(
            rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
        )
        .dropDuplicates(["doc_id", "text"])
    )
    return docs.filter(~is_drop_candidate).unionByName(retained_docs)
