"""Allow or block URLs using rules indexed by their rarest literal token.

A token is a maximal run of ASCII letters and digits. A rule can only match a URL that contains all
of the rule's tokens, so indexing it by one is sufficient. URLs are joined to the index on token,
and regexes are evaluated only for those candidates. Rules are a DataFrame, so they scale to millions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# URL keywords that indicate gambling, pharmacy spam, adult, advertising and piracy sites.
BLOCKED_SITE_PATTERNS = """
    ^casino^ ^casinos^ ^poker^ ^bets^ ^betting^ ^gambling^ ^jackpot^
    ^pills^ ^viagra^ ^cialis^ ^no^prescription^
    ||adult^ ^porn^ ^xxx^ ^escorts^
    ||ads^ ||adserver^ ||tracking^ ^popunder^ /adclick^
    ||spam^ ^linkfarm^ ^warez^ ^keygen^
""".split()

# Sentinel token added to every URL. Rules with no complete literal token are indexed under it.
_ANY_URL = ""
_SUBDOMAIN_PATTERN = r"(?:[^/?#]*?\.)??"


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``verdict``, ``host`` and ``path`` rows, each named by its host plus path.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. Paths are
    case-sensitive. A null path is treated as empty, and rows without a host or verdict are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    literals = (_escape(part, r"\p{Punct}") for part in (host, path))
    regex = F.format_string(rf"\A{_SUBDOMAIN_PATTERN}(?i:%s)(?=[/?#]|\z)%s", *literals)
    delimited_text = F.concat(F.lit("|"), host, F.lit("|"), _ascii_lower(path))
    valid_sites = sites.filter(~path.rlike("[?#]"))
    return _build_rules(
        valid_sites, F.concat(host, path), regex, delimited_text, is_site=True
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``verdict`` and ``pattern`` rows written in Adblock-style filter syntax.

    Patterns match anywhere after the scheme and are ASCII case-insensitive. ``*`` matches any text,
    and ``^`` matches either end or one character other than an ASCII letter or digit. A leading
    ``||`` anchors to the start of the host or a parent domain, and a trailing ``|`` to the URL's end.
    """
    pattern = _ascii_lower(F.col("pattern"))
    body = _escape(F.regexp_replace(pattern, r"\A\|\||\|\z", ""), r"[\p{Punct}&&[^*^]]")
    body = F.replace(body, F.lit("^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    # Atomic groups commit each segment to its leftmost match, avoiding catastrophic backtracking.
    body = F.replace(body, F.lit("*"), F.lit(")(?>.*?"))
    start = F.when(pattern.startswith("||"), _SUBDOMAIN_PATTERN).otherwise(".*?")
    end = F.when(pattern.endswith("|"), r"\z").otherwise("")
    regex = F.format_string(r"(?is)\A(?>%s%s%s)", start, body, end)
    return _build_rules(patterns, F.col("pattern"), regex, pattern, is_site=False)


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` with the lowest document frequency in ``pages``."""
    rule_tokens = materialize(rules.select("rule", F.explode("tokens").alias("token")))
    matched_tokens = lookup_join(
        _explode_url_tokens(pages),
        rule_tokens.select("token"),
        "token",
        "page_id",
        "left_semi",
    )
    frequencies = materialize(matched_tokens.groupBy("token").count())
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return materialize(
        lookup_join(rule_tokens, frequencies, "token", "rule", "left")
        .groupBy("rule")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied site ``rule`` or ``pattern``, and ``verdict``.

    ``rules`` is a union of :func:`site_rules` and :func:`pattern_rules`. Site rules take precedence
    over patterns, then longer rules over shorter ones, then block over allow. Unmatched URLs get
    the ``default`` verdict, as do URLs that are null or lack ``://``, which have an empty host and
    path. Each input row produces one output row, including duplicates and rows with null ids. URLs
    can be any length, other columns are ignored, and empty input returns no rows.
    """
    candidates = lookup_join(
        _explode_url_tokens(pages),
        index_rules(rules, pages),
        "token",
        "page_id",
        "left",
    )
    precedence = F.struct(
        "rule.is_site",
        F.length("rule.name"),
        F.col("rule.verdict") == BLOCK,
        "rule.name",
        "rule.verdict",
    )
    is_match = F.regexp_like("address", F.col("rule.regex"))
    return (
        candidates.groupBy("page_id", "address")
        .agg(
            F.max(F.when(is_match, precedence)).alias("best"),
            F.count_if(F.isnull("token")).cast("int").alias("copies"),
        )
        .select(
            F.explode(F.array_repeat("page_id", "copies")).alias("page_id"),
            _ascii_lower(_extract_url_part(r"\A([^/?#]*)")).alias("host"),
            _extract_url_part(r"\A[^/?#]*([^?#]*)").alias("path"),
            F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            F.when(~F.col("best.is_site"), F.col("best.name")).alias("pattern"),
        )
    )


def _build_rules(
    df: DataFrame, name: Column, regex: Column, text: Column, is_site: bool
) -> DataFrame:
    """Build rule structs and extract their index tokens from ``text``.

    Only a run delimited on both sides is guaranteed to be a complete token of the URL.
    """
    tokens = F.regexp_extract_all(
        text, F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
    rule = F.struct(
        name.alias("name"),
        "verdict",
        regex.alias("regex"),
        F.lit(is_site).alias("is_site"),
    )
    return df.filter((name != "") & F.isnotnull("verdict")).select(
        rule.alias("rule"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_ANY_URL)))
        .alias("tokens"),
    )


def _explode_url_tokens(pages: DataFrame) -> DataFrame:
    """Return one row per distinct token of each URL, plus a null-token marker row per page."""
    scheme_end = F.instr("url", "://")
    address = F.when(scheme_end > 0, F.substr("url", scheme_end + 3))
    words = F.split(_ascii_lower(F.coalesce("address", F.lit(""))), "[^a-z0-9]+")
    tokens = F.array_union(words, F.array(F.lit(_ANY_URL), F.lit(None)))
    return pages.select("page_id", address.alias("address")).withColumn(
        "token", F.explode(tokens)
    )


def _extract_url_part(regex: str) -> Column:
    return F.coalesce(F.regexp_extract("address", regex, 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape(text: Column, char_class: str) -> Column:
    return F.regexp_replace(text, char_class, r"\\$0")
