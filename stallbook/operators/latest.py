"""Select the latest records from append-only tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in descending `order_by` order, with nulls last.

    Spark also applies the top-1 limit before the shuffle, so a heavily duplicated key shuffles only one row
    per map task. The result stays partitioned by `keys`.
    """
    sort_order = ", ".join(f"{expr} DESC NULLS LAST" for expr in order_by)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {sort_order})"
    )
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
    """Return an aggregate over `df` as a scalar subquery, usable in a filter or column of any DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def get_latest_file_version(df: DataFrame, version: str, loaded_at: str) -> DataFrame:
    """Return all rows of the most recently loaded file version, for sources where each file is a full snapshot."""
    return df.where(
        F.col(version)
        == scalar_aggregate(df, f"max(struct({loaded_at}, {version})).{version}")
    )
