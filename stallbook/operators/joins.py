"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.parallel import JobPool
from stallbook.storage.scratch import materialize

SALT_BUCKETS = 16
# Assumed maximum ratio of decoded size to on-disk size for a small Parquet file.
_MAX_EXPANSION_FACTOR = 1000

Lookup = tuple[DataFrame, Sequence[str]]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the decoded size of a materialized `df` is within the session's broadcast threshold.

    The planner estimates from file sizes, which can be a hundred times smaller than the decoded data.
    """
    threshold = _broadcast_threshold(df)
    size_exprs = [str(8 + 8 * len(df.columns))]
    for name, sql_type in df.dtypes:
        if sql_type in ("string", "binary") or "<" in sql_type:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0L)")
    return (
        threshold >= 0
        and df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= threshold
    )


def materialize_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Materialize distinct `key` values for a semi-join, broadcast if they fit to avoid shuffling the large table."""
    keys = materialize(df.select(key).distinct(), "keys")
    return F.broadcast(keys) if fits_broadcast(keys) else keys.hint("merge")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    condition: str = "true",
) -> DataFrame:
    """Left-join a lookup using null-safe key equality. `keys` and `condition` must match at most one lookup row.

    Unless its source files total only a few kilobytes, the lookup is eagerly materialized and measured. A small lookup
    is broadcast. A larger one uses a salted join: each key's fact rows are hashed into buckets by `spread_by`, a
    high-cardinality column. Both sides are then plain shuffles, which lets adaptive query execution split any bucket
    that is still skewed.
    """
    return _broadcast_or_salted_join(
        facts, *_prepare_lookup(lookup), keys, spread_by, condition
    )


def join_lookups(
    facts: DataFrame, lookups: Sequence[Lookup], spread_by: str
) -> DataFrame:
    """Join several (lookup, keys) pairs as in `join_lookup`, preparing the lookups concurrently."""
    with JobPool(facts.sparkSession) as pool:
        prepared = list(pool.map(_prepare_lookup, (lookup for lookup, _ in lookups)))
    for (lookup, can_broadcast), (_, keys) in zip(prepared, lookups):
        facts = _broadcast_or_salted_join(facts, lookup, can_broadcast, keys, spread_by)
    return facts


def _prepare_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    if _is_small_on_disk(lookup):
        return lookup, True
    materialized = materialize(lookup, "lookup")
    return materialized, fits_broadcast(materialized)


def _broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    can_broadcast: bool,
    keys: Sequence[str],
    spread_by: str,
    condition: str = "true",
) -> DataFrame:
    keys = list(keys)
    if can_broadcast:
        lookup = F.broadcast(lookup)
    else:
        facts = facts.selectExpr(
            "*", f"int(pmod(xxhash64({spread_by}), {SALT_BUCKETS})) AS _salt"
        )
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
        ).hint("merge")
        keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            [
                *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
                f"({condition})",
            ]
        )
    )
    return facts.join(
        lookup.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop("_salt", *key_aliases.values())


def full_outer_join(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Full-outer-join two DataFrames that each have one row per key, using null-safe key equality.

    Each side's non-key columns are packed into a struct named after that side, which is null if it lacks the key.
    """

    def pack_values(name: str, df: DataFrame) -> DataFrame:
        value_columns = ", ".join(column for column in df.columns if column not in keys)
        return df.select(
            exprs(
                **{f"_{name}_{key}": key for key in keys},
                **{name: f"struct({value_columns})"},
            )
        )

    left, right = sides
    join_condition = F.expr(
        " AND ".join(f"_{left}_{key} <=> _{right}_{key}" for key in keys)
    )
    joined = pack_values(left, sides[left]).join(
        pack_values(right, sides[right]), join_condition, "full"
    )
    merged_keys = exprs(
        **{key: f"coalesce(_{left}_{key}, _{right}_{key})" for key in keys}
    )
    return joined.select(*merged_keys, left, right)


def find_differences(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is missing from either side, or whose values differ in any column of `expected`."""
    joined = full_outer_join(
        keys, expected=expected, actual=actual.selectExpr(*expected.columns)
    )
    mismatch_exprs = [
        f"NOT expected.{name} <=> actual.{name}"
        for name in expected.columns
        if name not in keys
    ]
    return joined.where(
        " OR ".join(["expected IS NULL", "actual IS NULL", *mismatch_exprs])
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_small_on_disk(df: DataFrame) -> bool:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = [leaves.apply(i) for i in range(leaves.size())]
    if any(table.nodeName() != "LogicalRelation" for table in tables):
        return False
    stored_bytes = sum(int(str(table.stats().sizeInBytes())) for table in tables)
    return stored_bytes * _MAX_EXPANSION_FACTOR <= _broadcast_threshold(df)
