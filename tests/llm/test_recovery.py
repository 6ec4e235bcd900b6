"""Test recovery when each input task fails partway through its first attempt. Texts are synthetic."""

from pyspark import TaskContext

from tests.llm.corpus import documents, pages, generate_words
from tests.support import to_multiset
from tillstar.llm import queries
from tillstar.llm.near_dedup import find_near_duplicates
from tillstar.llm.warc import describe_records, read_chunks, write_archives

TEXTS = [" ".join(generate_words(i % 15, 100)[i // 30 :]) for i in range(60)]


def inject_task_failure(df):
    def fail_midway_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if not TaskContext.get().attemptNumber():
                raise ConnectionError("lost for the test")
            yield batch[len(batch) // 2 :]

    return df.repartition(2).mapInArrow(fail_midway_on_first_attempt, df.schema)


def test_task_retries_do_not_change_near_dedup_or_packing_results(spark):
    docs = documents(spark, TEXTS, source=["a", "b"] * 30)
    for operator in (find_near_duplicates, queries.pack):
        assert to_multiset(operator(inject_task_failure(docs))) == to_multiset(
            operator(docs)
        )


def test_every_page_is_archived_exactly_once(spark, tmp_path):
    pages_df = pages(
        spark, [(page_id, "http://a.test/", text) for page_id, text in enumerate(TEXTS)]
    )
    write_archives(inject_task_failure(pages_df), str(tmp_path))
    records = describe_records(read_chunks(spark, str(tmp_path)))
    assert to_multiset(records.select("page_id", "intact")) == to_multiset(
        [(page_id, True) for page_id in range(60)]
    )
