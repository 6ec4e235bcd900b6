import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Create a synthetic corpus directory with nulls, ties, duplicates and unusual characters."""
    words = generate_words(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(words),
        "\n".join(words) + "  ",
        " ".join(words).upper(),
        " ".join([*words[:59], "other"]),
        " ".join(words[:9] * 3 + words[20:]),
        "one line\n\none line\n \n \none line\r\ntwo <b>#lines</b> & 5% | $",
        "a " * 9,
    ]
    urls = [
        None,
        "example.com/en/no-scheme",
        "https://EXAMPLE.com/en/a?b=/c#d",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
        "http://example.com",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://notexample.com/en/",
        "http://net/es/",
        "http://İ.net?x=/fr/",
        "see http://a.net/fr/ or http://b.com/\n",
    ]
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1" * 20,
    ]
    tables = {
        "documents": make_arrow_table(
            {
                "doc_id": "bigint",
                "text": "string",
                "lang": "string",
                "source": "string",
            },
            [
                (50 - 3 * i, text, "xx" if i % 3 else None, None)
                for i, text in enumerate(texts)
            ],
        ),
        "pages": make_arrow_table(
            {"page_id": "bigint", "url": "string", "html": "string"},
            [(5 - i, url, payloads[i % len(payloads)]) for i, url in enumerate(urls)],
        ),
        "labels": make_arrow_table(
            dict.fromkeys(["doc_id", "quality", "toxic"], "bigint"),
            [(50, None, None), (2, 1, 0), (-1, 1, 1), (999, 0, 1)],
        ),
    }
    data_dir = tmp_path_factory.mktemp("odd corpus")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, odd_corpus_dir):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "labels"):
        table = pq.read_table(f"{odd_corpus_dir}/{name}.parquet")
        pq.write_table(table[:0], data_dir / f"{name}.parquet")
    return str(data_dir)
