"""Bloom filters that avoid shuffling wide rows with no matching join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
# Size of the bitmaps returned by `bitmap_construct_agg`.
PAGE_BITS = 32768
MAX_FILTER_BYTES = 16 << 20
_PAGES_PER_TASK = 64


def might_contain(keys_df: DataFrame, *columns: str) -> Column:
    """Return a Bloom filter predicate that tests whether ``columns`` may occur in ``keys_df``.

    False positives are possible, but false negatives are not. The columns must have the same types
    on both sides. ``keys_df`` is read twice, so it should be materialized. The filter is capped at
    ``MAX_FILTER_BYTES``: beyond that capacity the false positive rate rises, and more rows reach
    the exact join that follows.
    """
    return _build_bloom_filter(keys_df, columns, _approx_count_keys(keys_df, columns))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose ``join_key`` is in ``keys_df``, with a false positive rate up to about 1/8.

    Avoids a shuffle while the Bloom filter is selective enough, and falls back to a semi join when
    there are too many keys.
    """
    key_count = _approx_count_keys(keys_df, [join_key])
    candidates = df.filter(_build_bloom_filter(keys_df, [join_key], key_count))
    if key_count <= MAX_FILTER_BYTES:
        return candidates
    return candidates.join(
        keys_df.select(join_key).distinct(), join_key, "left_semi"
    ).select(*df.columns)


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Anti join against ``keys_df``, shuffling only rows that may match on the first join key."""
    may_match = might_contain(keys_df, join_keys[0])
    unmatched = df.filter(may_match).join(keys_df, list(join_keys), "left_anti")
    return df.filter(~may_match).unionByName(unmatched)


def _approx_count_keys(keys_df: DataFrame, columns: Sequence[str]) -> int:
    return keys_df.agg(F.approx_count_distinct(F.xxhash64(*columns))).first()[0]


def _build_bloom_filter(
    keys_df: DataFrame, columns: Sequence[str], key_count: int
) -> Column:
    if key_count > MAX_FILTER_BYTES * 8:
        return F.lit(True)
    page_count = min(
        key_count * BITS_PER_KEY // PAGE_BITS + 1, MAX_FILTER_BYTES * 8 // PAGE_BITS
    )
    bit_index = F.pmod(F.xxhash64(*columns), F.lit(page_count * PAGE_BITS))
    page_index = F.floor(bit_index / PAGE_BITS)
    bit_offset = bit_index % PAGE_BITS

    empty_pages = keys_df.sparkSession.range(0, page_count, 1, 1).selectExpr(
        "id", "NULL"
    )
    # 64-bit words are read in place. Slicing a binary page would copy the page for every row.
    word_sql = "bigint(conv(hex(substring(bits, 8 * word + 1, 8)), 16, -10))"
    word_array_sql = (
        f"transform(sequence(0, {PAGE_BITS // 64 - 1}), word -> {word_sql})"
    )
    bitmaps = (
        keys_df.select(page_index.alias("page"), bit_offset.alias("bit"))
        .union(empty_pages)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .withColumn("bits", F.expr(word_array_sql))
        .coalesce(page_count // _PAGES_PER_TASK + 1)
        .selectExpr("sort_array(collect_list(struct(page, bits))).bits")
    )
    word = F.get(
        F.get(bitmaps.scalar(), page_index.cast("int")), (bit_offset / 64).cast("int")
    )
    # Words are big-endian, so XOR with 56 to reverse the byte index.
    return F.bit_get(word, (bit_offset % 64).bitwiseXOR(56).cast("int")) == 1
