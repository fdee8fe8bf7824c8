"""Flatten nested and wide data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stallbook.functions.sql import literal, struct_of


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer inlines a projected expression into every filter and lambda that references it. It does not
    inline generators, so the columns are produced by a single-row generator.
    """
    return df.selectExpr("*", f"inline(array({struct_of(**columns)}))")


def explode_indexed(
    df: DataFrame, array: str, index: str, element: str, outer: bool = False
) -> DataFrame:
    """Explode the `array` expression with a zero-based index. `outer` keeps rows with a null or empty array."""
    return df.selectExpr(
        "*",
        f"{'posexplode_outer' if outer else 'posexplode'}({array}) AS ({index}, {element})",
    )


def unpivot_positive(
    df: DataFrame, columns: Mapping[str, str], label: str, value: str
) -> DataFrame:
    """Unpivot to one row per positive value, labelled by its key in `columns`.

    A row with no positive values is kept with a null label and 0, to distinguish an empty record from a missing one.
    """
    any_positive = " OR ".join(f"{column} > 0" for column in columns.values())
    pairs = [
        struct_of(**{label: literal(name), value: column})
        for name, column in columns.items()
    ]
    pairs.append(struct_of(**{label: "NULL", value: f"IF({any_positive}, NULL, 0)"}))
    unpivoted = df.selectExpr("*", f"inline(array({', '.join(pairs)}))")
    return unpivoted.where(f"{value} > 0 OR ({label} IS NULL AND {value} = 0)").drop(
        *columns.values()
    )
