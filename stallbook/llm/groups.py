"""Join helpers for skewed corpora, where one key may have a third of the rows and shuffling text is the main cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.operators.latest import scalar_aggregate

# One bucket per bit of the 64-bit mask that tracks which salts a group uses.
_SALT_BUCKETS = 64
# 16 MB, effective for up to about 50 million ids.
_MAX_FILTER_WORDS = 2**21


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add per-`key` `aggregates` to each row and keep the groups that satisfy `having`. Null keys are dropped.

    A window function would send a whole group to one task. Instead, groups are aggregated map-side and joined back
    with a salt derived from `spread_by`, a high-cardinality column. Aggregates are replicated only to the salts
    their group uses, so small groups add no overhead, and adaptive query execution can split a salt bucket further.
    """
    salted = df.select(
        exprs("*", _salt=f"int(pmod(xxhash64({spread_by}), {_SALT_BUCKETS}))")
    )
    aggregated = (
        salted.groupBy(key)
        .agg(*exprs(**aggregates, _used="bit_or(shiftleft(1L, _salt))"))
        .where(having)
    )
    replicated = aggregated.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    ).where("getbit(_used, _salt) = 1")
    return salted.join(replicated.drop("_used"), [key, "_salt"]).drop("_salt")


def build_bloom_filter(keys_df: DataFrame, key: str = "doc_id") -> Column:
    """Build a size-capped Bloom filter predicate: true for every integer `key` in `keys_df`, false for most others.

    Only rows that pass need to be shuffled for a join with `keys_df`, which is read twice and should be
    materialized. A saturated filter yields more false positives but never changes the join result.
    """
    n_words = min(keys_df.count() // 4 + 1, _MAX_FILTER_WORDS)
    hash_expr = f"xxhash64(bigint({key}))"
    index_expr = f"int(pmod(shiftright({hash_expr}, 18), {n_words}))"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    masks = keys_df.select(exprs(word=index_expr, bits=mask_expr)).union(
        keys_df.sparkSession.range(n_words).selectExpr("id", "0L")
    )
    merged = masks.groupBy("word").agg(*exprs(bits="bit_or(bits)"))
    bitset = scalar_aggregate(
        merged, "sort_array(collect_list(struct(word, bits))).bits"
    )
    return F.get(bitset, F.expr(index_expr)).bitwiseAND(F.expr(mask_expr)) == F.expr(
        mask_expr
    )
