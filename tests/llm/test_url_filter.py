"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

from tests.llm.corpus import pages, with_clashing_columns
from tests.support import to_multiset, collect_as_dict, make_df
from tillstar.llm import queries
from tillstar.llm.url_filter import (
    index_rules,
    evaluate_urls,
    pattern_rules,
    site_rules,
)
from tillstar.session import overriding


def make_site_rules(spark, *rows):
    return site_rules(
        make_df(spark, rows, verdict="string", host="string", path="string")
    )


def make_pattern_rules(spark, *rows):
    return pattern_rules(make_df(spark, rows, verdict="string", pattern="string"))


def make_pages_from_urls(spark, urls):
    return pages(spark, [(n, f"http://{url}", None) for n, url in enumerate(urls)])


def matches_pattern(pattern, url):
    wildcards = {"*": ".*", "^": r"(^|[^a-z0-9]|\Z)"}
    body = pattern.removeprefix("||").removesuffix("|")
    start = r"^([^/?#]*\.)?" if pattern.startswith("||") else ""
    end = r"\Z" if pattern.endswith("|") else ""
    regex = (
        start + "".join(wildcards.get(char) or re.escape(char) for char in body) + end
    )
    return re.search(regex, url, re.IGNORECASE | re.ASCII)


def test_indexed_matching_equals_brute_force(spark):
    rng = random.Random(2)

    def random_text(extra_chars, num_parts):
        return "".join(
            rng.choices(
                ["ad", "AD", "x", "7", ".", "/", "?", *extra_chars], k=num_parts
            )
        )

    rules = {
        rng.choice(["", "||"])
        + random_text("*^^(", rng.randint(2, 6))
        + rng.choice(["", "", "|"])
        for _ in range(400)
    }
    # Rules with few alphanumeric characters match almost every URL and would mask the others.
    rules = {rule for rule in rules if sum(map(str.isalnum, rule)) >= 3}
    urls = [random_text("-é(", rng.randint(0, 9)) for _ in range(500)]
    urls += [
        re.sub("[|*^]+", lambda _: random_text("-", 1), rule) for rule in sorted(rules)
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = evaluate_urls(
            make_pages_from_urls(spark, urls),
            make_pattern_rules(spark, *(("block", r) for r in rules)),
        )
        actual = collect_as_dict(result, "page_id", "pattern")
    expected = [
        max(
            (r for r in rules if matches_pattern(r, url)),
            key=lambda r: (len(r), r),
            default=None,
        )
        for url in urls
    ]
    assert actual == dict(enumerate(expected)) and len(set(expected)) > 50


def test_rules_are_indexed_by_rarest_complete_token(spark):
    corpus = make_pages_from_urls(
        spark, ["shop.test/en/1", "shop.test/en/2", "news.test/en/", "news.test/fr/"]
    )
    rules = make_site_rules(
        spark, ("block", "news.test", "/fr/"), ("block", "shop.test", "/en/rare")
    ).union(
        make_pattern_rules(spark, ("block", "||test^*/unseen^"), ("block", "part*word"))
    )
    assert collect_as_dict(index_rules(rules, corpus), "rule.name", "token") == {
        "news.test/fr/": "fr",
        "shop.test/en/rare": "shop",
        "||test^*/unseen^": "unseen",
        "part*word": "",
    }


def test_precedence_is_site_rule_then_longest_rule_then_block(spark):
    rules = make_site_rules(
        spark,
        ("allow", "A.test", None),
        ("block", "a.test", "/x+"),
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
        (None, "c.test", "/"),
        ("block", None, "/"),
    ).union(
        make_pattern_rules(
            spark, ("block", "^casino^"), ("allow", "^casino^history^"), ("block", None)
        )
    )
    urls = "a.test/casino m.a.test/x+y b.test/ c.test/casino a.tests/casino-history".split()
    result = evaluate_urls(make_pages_from_urls(spark, urls), rules)
    assert to_multiset(
        result.select("page_id", "rule", "pattern", "verdict")
    ) == to_multiset(
        [
            (0, "a.test", None, "allow"),
            (1, "a.test/x+", None, "block"),
            (2, "b.test/", None, "block"),
            (3, None, "^casino^", "block"),
            (4, None, "^casino^history^", "allow"),
        ]
    )


def test_handles_edge_case_rows(spark):
    long_path = "/a" * 100_000
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "x://B", None),
        (3, f"x://b{long_path}/end", None),
    ]
    pages_df = with_clashing_columns(pages(spark, rows + rows[2:3]))
    result = evaluate_urls(
        pages_df,
        make_pattern_rules(spark, ("block", "a*a*a*a*/end|"), ("block", "a*a*a*z")),
    )
    assert to_multiset(
        result.select("page_id", "host", "path", "verdict")
    ) == to_multiset(
        [
            (1, "", "", "allow"),
            (2, "", "", "allow"),
            (3, "b", f"{long_path}/end", "block"),
        ]
        + [(None, "b", "", "allow")] * 2
    )
    assert (
        evaluate_urls(pages_df, make_pattern_rules(spark), "block")
        .filter("verdict = 'block'")
        .count()
        == 5
    )


def test_default_patterns_block_unwanted_sites_with_few_false_positives(
    spark, medium_dir
):
    without_site_rule = (
        queries.url_verdicts(spark, medium_dir).filter("rule IS NULL").collect()
    )
    assert {row.verdict for row in without_site_rule if "casino" in row.host} <= {
        "block"
    }
    assert sum(row.verdict == "allow" for row in without_site_rule) > 0.8 * len(
        without_site_rule
    )
