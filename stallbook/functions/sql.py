"""General-purpose expression helpers."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Also escape dollar signs to prevent Spark's ${name} variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def exprs(*unaliased: str, **aliased: str) -> list[Column]:
    """Convert SQL expressions to columns for `select` or `agg`, using keyword names as aliases."""
    return [
        F.expr(expr)
        for expr in (
            *unaliased,
            *(f"{expr} AS `{alias}`" for alias, expr in aliased.items()),
        )
    ]


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles; datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP_LTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_of(values: Iterable[object]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(**fields: str) -> str:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether `value` is in `choices`. Empty `choices` yields false; otherwise a null value yields null."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Return the label of the first true condition. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def translate(value: str, mapping: Mapping[object, object]) -> str:
    """Look up `value` in `mapping`, returning null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp `value` between `low` and `high`, preserving nulls."""
    low, high = literal(low), literal(high)
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def safe_divide(
    numerator: str, denominator: str, min_denominator: int | None = None
) -> str:
    """Divide as doubles, returning null if the denominator is zero or below `min_denominator`."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    if min_denominator is None:
        return quotient
    return f"IF(({denominator}) >= {min_denominator}, {quotient}, NULL)"


def sum_or_zero(value: str, condition: str | None = None) -> str:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return (
        f"coalesce(sum({f'IF({condition}, {value}, NULL)' if condition else value}), 0)"
    )


def array_sum(
    array: str, value: str, condition: str = "true", sql_type: str = "BIGINT"
) -> str:
    """Sum over an array within a row, like `sum_or_zero`. `value` and `condition` refer to the element as `e`."""
    next_subtotal = f"CAST(subtotal + coalesce({value}, 0) AS {sql_type})"
    zero = f"CAST(0 AS {sql_type})"
    return f"coalesce(aggregate({array}, {zero}, (subtotal, e) -> IF({condition}, {next_subtotal}, subtotal)), {zero})"


def array_greatest(array: str, value: str, condition: str) -> str:
    """Return the maximum `value` over the array elements `e` matching `condition`, or null if there are none."""
    return f"array_max(transform({array}, e -> IF({condition}, {value}, NULL)))"


def surrogate_key(*columns: str) -> str:
    """Hash `columns` into a deterministic key. Parts are length-prefixed, so null, '' and separators never collide."""
    parts = (
        f"coalesce(concat(length(string({name})), ':', string({name})), '-')"
        for name in columns
    )
    return f"md5(concat({', '.join(parts)}))"
