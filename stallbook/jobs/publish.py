"""Publish or validate individual models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stallbook.operators.joins import union_all
from stallbook.plans.layouts import BALANCED_TABLES, MONTHLY_PARTITIONS
from stallbook.plans.models import Models
from stallbook.quality.checks import (
    CheckResult,
    count_failures,
    enforce_results,
    find_model_failures,
    summarize_failures,
)
from stallbook.quality.suite import Suite, build_publication_checks
from stallbook.storage.store import Store


def publish(store: Store, models: Models, name: str) -> DataFrame:
    """Stage a model, run its publication checks on the staged rows, and only then replace the existing table."""
    change = store.stage(
        name,
        models[name],
        MONTHLY_PARTITIONS.get(name),
        is_balanced=name in BALANCED_TABLES,
    )
    models.use(name, store.preview(change))
    enforce_results(
        count_failures(name, build_publication_checks(models.settings)[name], models)
    )
    store.commit(change)
    return models[name]


def run_checks(
    store: Store,
    models: Models | Mapping[str, DataFrame],
    suite: Suite,
    findings_table: str,
) -> list[CheckResult]:
    """Run a check suite, write its failures to `findings_table`, and return the result of each check."""
    failures_df = union_all(
        [find_model_failures(name, checks, models) for name, checks in suite.items()]
    )
    return summarize_failures(store.replace(findings_table, failures_df), suite)
