import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_multiset
from tillstar.llm.token_counts import count_document_tokens, summarize_files

# The separator's byte pattern also appears unaligned, spanning the other two token ids.
SEPARATOR, OTHERS = 0x0102, [0x0200, 0x0001]


def count_tokens_sequentially(file_name, ids):
    start = doc_no = 0
    for pos, token in enumerate(ids):
        if token == SEPARATOR:
            yield file_name, doc_no, start, pos - start, True
            start, doc_no = pos + 1, doc_no + 1
    if start < len(ids):
        yield file_name, doc_no, start, len(ids) - start, False


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1000)])
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(6)
    files = {
        "random 1.bin": rng.choices([SEPARATOR, *OTHERS * 3], k=300),
        "only separators.bin": [SEPARATOR] * 15,
        "no separator.bin": OTHERS * 14,
        "long.bin": [SEPARATOR, *OTHERS * 600, SEPARATOR],
        "empty.bin": [],
    }
    files["copy.bin"] = files["random 1.bin"]
    for file_name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / file_name)
    result = count_document_tokens(spark, str(tmp_path), SEPARATOR, dtype, block_tokens)
    actual = result.withColumn("file", F.substring_index("file", "/", -1))
    assert to_multiset(actual) == to_multiset(
        [row for item in files.items() for row in count_tokens_sequentially(*item)]
    )


def test_totals_per_file_and_overall(spark, tmp_path):
    np.array([5, 5, 0, 0, 5], "<u2").tofile(tmp_path / "a.bin")
    np.array([5, 5, 5, 0], "<u2").tofile(tmp_path / "b.bin")
    totals = summarize_files(count_document_tokens(spark, str(tmp_path), separator=0))
    assert to_multiset(totals.drop("file")) == to_multiset(
        [(3, 3, 2, 1, 1), (1, 3, 3, 0, 0), (4, 6, 3, 1, 1)]
    )


def test_empty_directory_returns_no_rows_and_truncated_token_id_raises(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), SEPARATOR).collect() == []
    (tmp_path / "odd.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="whole number"):
        count_document_tokens(spark, str(tmp_path), SEPARATOR)
