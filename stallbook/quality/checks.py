"""Define data quality checks on a model, run them and evaluate the results.

All row-level rules of a model share one scan. Cross-row checks aggregate before they shuffle, so skewed keys
add no extra cost.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, literal, is_in
from stallbook.operators.joins import materialize_distinct_keys, union_all
from stallbook.operators.timeline import day_bit, day_block

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"


class CheckFailed(Exception):
    """Raised when a check with error severity fails."""


@dataclass(frozen=True)
class Check:
    """A data quality check, defined by a row-level SQL predicate (`rule`) or a query for failures (`find`).

    A rule fails where it evaluates to false; null passes. `find` receives the model's DataFrame, then the tables
    named in `needs`. Each returned row counts as one failure, or as `failing_rows` failures if it has that column.
    """

    name: str
    rule: str | None = None
    find: Callable[..., DataFrame] | None = None
    needs: tuple[str, ...] = ()
    row_filter: str = "true"
    severity: str = ERROR
    tolerated_pct: int = 0

    def named(self, name: str) -> "Check":
        """Return a copy of this check with the given name."""
        return replace(self, name=name)

    def where(self, row_filter: str) -> "Check":
        """Return a copy of this check that applies only to rows matching `row_filter`."""
        return replace(self, row_filter=row_filter)

    def warn(self) -> "Check":
        """Return a non-blocking copy of this check with warning severity."""
        return replace(self, severity=WARN)


class CheckResult(NamedTuple):
    """The result of one check. `status` is 'pass' on success and the check's severity on failure."""

    model: str
    check_name: str
    severity: str
    checked_rows: int
    failing_rows: int
    status: str


def rule(name: str, condition: str) -> Check:
    """Create a row-level check that fails where `condition` is false."""
    return Check(name, rule=condition)


def not_null(column: str) -> Check:
    """Check that `column` contains no nulls."""
    return rule(f"{column}_filled", f"{column} IS NOT NULL")


def min_fill_rate(column: str, min_pct: int) -> Check:
    """Check that `column` is non-null in at least `min_pct` percent of rows."""
    return replace(
        not_null(column), name=f"{column}_share", tolerated_pct=100 - min_pct
    )


def accepted_values(column: str, values: Iterable[object]) -> Check:
    """Check that `column` contains only the given values."""
    return rule(f"{column}_known", is_in(column, values))


def in_range(
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
    inclusive: bool = True,
) -> Check:
    """Check that the values of `column` are within the given bounds."""
    operator = "<=" if inclusive else "<"
    bounds = [f"{min_value} {operator} {column}"] * (min_value is not None) + [
        f"{column} {operator} {max_value}"
    ] * (max_value is not None)
    return rule(f"{column}_range", " AND ".join(bounds))


def unique(*columns: str, day: str | None = None) -> Check:
    """Check that `columns` form a unique key, treating nulls as equal. Every row with a duplicate key fails.

    For persisted daily series, set `day` to the date column in `columns`. Only series that may contain a duplicate
    date are then shuffled at row level.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        candidates_df = _find_duplicate_candidates(df, columns, day) if day else df
        return (
            candidates_df.groupBy(*columns)
            .agg(*exprs(failing_rows="count(*)"))
            .where("failing_rows > 1")
        )

    return Check(f"{'_'.join(columns)}_unique", find=find_duplicates)


def foreign_key(
    column: str,
    parent: str,
    parent_column: str | None = None,
    parent_filter: str = "true",
) -> Check:
    """Check that every non-null value of `column` exists in the referenced column of the `parent` table."""

    def find_orphan_keys(df: DataFrame, parent_df: DataFrame) -> DataFrame:
        key_counts_df = df.groupBy(exprs(missing_value=column)).agg(
            *exprs(failing_rows="count(*)")
        )
        parent_keys_df = (
            parent_df.where(parent_filter)
            .select(exprs(missing_value=parent_column or column))
            .distinct()
        )
        return key_counts_df.where("missing_value IS NOT NULL").join(
            parent_keys_df, "missing_value", "left_anti"
        )

    return Check(f"{column}_in_{parent}", find=find_orphan_keys, needs=(parent,))


def same_row_count(other_table: str) -> Check:
    """Check that the model's row count matches `other_table`. The absolute difference is the failure count."""

    def find_count_mismatch(df: DataFrame, other_df: DataFrame) -> DataFrame:
        signed_df = df.selectExpr("1 AS sign").union(other_df.selectExpr("-1 AS sign"))
        return signed_df.select(
            exprs(surplus_rows="sum(sign)", failing_rows="abs(sum(sign))")
        ).where("failing_rows > 0")

    return Check(
        f"as_many_rows_as_{other_table}", find=find_count_mismatch, needs=(other_table,)
    )


def max_age(column: str, today: date, max_age_days: int) -> Check:
    """Check that the latest date in `column` is at most `max_age_days` old. An empty model fails."""

    def find_stale_date(df: DataFrame) -> DataFrame:
        latest_date_df = df.select(exprs(newest=f"max({column})"))
        return latest_date_df.where(
            f"(datediff({literal(today)}, newest) <= {max_age_days}) IS NOT TRUE"
        )

    return Check(f"{column}_recent", find=find_stale_date)


def returns_no_rows(
    name: str, query: Callable[..., DataFrame], *dependencies: str
) -> Check:
    """Check that `query` returns no rows when run on the model and the tables named in `dependencies`."""
    return Check(name, find=query, needs=dependencies)


def find_check_failures(
    check: Check, df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the failures of a single check in that check's own output schema."""
    df = df.where(check.row_filter)
    if check.rule:
        return df.where(f"NOT ({check.rule})")
    return check.find(df, *(tables[name] for name in check.needs))


def find_model_failures(
    model: str, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the failures of all `checks` on `tables[model]` in a common schema, serialized as JSON in `detail`.

    Rows that pass every rule are aggregated into one row with a null `check_name`. `examined_rows` sums to the
    model's row count, which avoids a separate scan to count it.
    """
    df = tables[model]
    violation_exprs = "".join(
        f", IF({_violation_condition(check)}, '{check.name}', NULL)"
        for check in checks
        if check.rule
    )
    rule_failures_df = (
        df.selectExpr(
            f"concat_ws(' '{violation_exprs}) AS broken", "struct(*) AS record"
        )
        .groupBy(exprs("broken", detail="IF(broken = '', NULL, to_json(record))"))
        .agg(*exprs(copies="count(*)"))
        .selectExpr(
            "*",
            "posexplode_outer(split(nullif(broken, ''), ' ')) AS (position, check_name)",
        )
        .select(
            exprs(
                "check_name",
                "detail",
                failing_rows="IF(broken = '', 0, copies)",
                examined_rows="IF(position > 0, 0, copies)",
            )
        )
    )
    return _union_query_failures(rule_failures_df, model, checks, tables)


def count_failures(
    model: str, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Count failures without retaining the failing rows, so Spark can prune columns the checks do not use."""
    df = tables[model]
    count_exprs = [
        f"'{check.name}', count_if({_violation_condition(check)}), 0L"
        for check in checks
        if check.rule
    ]
    stack_args = ", ".join(["string(NULL), 0L, count(*)", *count_exprs])
    rule_failures_df = df.selectExpr(
        f"stack({len(count_exprs) + 1}, {stack_args}) AS (check_name, failing_rows, examined_rows)"
    )
    return summarize_failures(
        _union_query_failures(rule_failures_df, model, checks, tables), {model: checks}
    )


def summarize_failures(
    failures_df: DataFrame, checks_by_model: Mapping[str, Sequence[Check]]
) -> list[CheckResult]:
    """Aggregate failures, as returned by `find_model_failures`, into one result per model and declared check."""
    examined_counts = Counter()
    failure_counts = Counter()
    totals_df = failures_df.groupBy("model", "check_name").agg(
        F.sum("examined_rows"), F.sum("failing_rows")
    )
    for model, check_name, examined_rows, failing_rows in totals_df.collect():
        examined_counts[model] += examined_rows
        failure_counts[model, check_name] = failing_rows

    def build_result(model: str, check: Check) -> CheckResult:
        passed = (
            100 * failure_counts[model, check.name]
            <= check.tolerated_pct * examined_counts[model]
        )
        status = PASS if passed else check.severity
        return CheckResult(
            model,
            check.name,
            check.severity,
            examined_counts[model],
            failure_counts[model, check.name],
            status,
        )

    return [
        build_result(model, check)
        for model, checks in checks_by_model.items()
        for check in checks
    ]


def enforce_results(results: Sequence[CheckResult]) -> None:
    """Log warnings and raise `CheckFailed` if any result has error status."""
    messages = {
        result: f"{result.model}: {result.check_name} fails for {result.failing_rows} rows"
        for result in results
    }
    for result, message in messages.items():
        if result.status == WARN:
            log.warning(message)
    if errors := [
        message for result, message in messages.items() if result.status == ERROR
    ]:
        raise CheckFailed("; ".join(errors))


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = pa.schema(
        {
            name: pa.int64() if field_type is int else pa.string()
            for name, field_type in CheckResult.__annotations__.items()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([result._asdict() for result in results], schema)
    )


def _find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], day: str
) -> DataFrame:
    """Return the rows of each (series, `day_block`) group that has more rows than distinct days.

    Hash collisions can add false positives but never hide a duplicate.
    """
    key_exprs = (day_block(day) if name == day else name for name in columns)
    hashed_df = df.select(exprs(*columns, _block=f"xxhash64({', '.join(key_exprs)})"))
    block_counts_df = hashed_df.groupBy("_block").agg(
        *exprs(entries="count(*)", days=f"bit_count(bit_or({day_bit(day)}))")
    )
    return hashed_df.join(
        materialize_distinct_keys(
            block_counts_df.where("entries > coalesce(days, 0)"), "_block"
        ),
        "_block",
        "left_semi",
    )


def _violation_condition(check: Check) -> str:
    return f"({check.row_filter}) AND NOT ({check.rule})"


def _union_query_failures(
    rule_failures_df: DataFrame,
    model: str,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    def find_query_failures(check: Check) -> DataFrame:
        failures_df = find_check_failures(check, tables[model], tables)
        count_expr = "failing_rows" if "failing_rows" in failures_df.columns else "1L"
        return failures_df.select(
            exprs(
                check_name=literal(check.name),
                detail="to_json(struct(*))",
                failing_rows=count_expr,
                examined_rows="0L",
            )
        )

    query_failure_dfs = [find_query_failures(check) for check in checks if check.find]
    return union_all([rule_failures_df, *query_failure_dfs]).selectExpr(
        f"{literal(model)} AS model", "*"
    )
