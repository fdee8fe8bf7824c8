"""Build, publish and test the models of all layers in one run."""

import logging
from collections.abc import Collection
from concurrent.futures import Future
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, literal
from stallbook.jobs.incremental import ORDER_FACT, update_order_fact
from stallbook.jobs.publish import run_checks
from stallbook.operators.joins import union_all
from stallbook.parallel import JobPool
from stallbook.plans.layouts import BALANCED_TABLES, MONTHLY_PARTITIONS
from stallbook.plans.models import Models
from stallbook.quality.checks import (
    ERROR,
    CheckFailed,
    CheckResult,
    results_to_dataframe,
)
from stallbook.quality.suite import Suite, build_full_suite
from stallbook.settings import Settings
from stallbook.sources.tables import COLUMNS, RawTables
from stallbook.storage.store import Store

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"


class Model(NamedTuple):
    """A published model and its published upstream dependencies."""

    name: str
    layer: str
    stored_as: str
    parents: tuple[str, ...] = ()


# Topological order: each model must come after its parents and any models that its checks read.
MODELS = (
    Model("business_orders_staged", "staging", "view"),
    Model("orders_staged", "staging", "view"),
    Model("order_lines_staged", "staging", "view"),
    Model("order_line_events_staged", "staging", "view"),
    Model("order_fees_staged", "staging", "view"),
    Model("order_payments_staged", "staging", "view"),
    Model("offers_staged", "staging", "view"),
    Model("settlement_lines_staged", "staging", "view"),
    Model("stock_levels_staged", "staging", "view"),
    Model("unit_costs_staged", "staging", "view"),
    Model("cancellation_reasons", "intermediate", "view", ("business_orders_staged",)),
    Model(
        "order_fee_allocation",
        "intermediate",
        "view",
        ("order_lines_staged", "order_fees_staged"),
    ),
    Model(
        "order_line_outcomes",
        "intermediate",
        "view",
        ("orders_staged", "order_lines_staged", "order_line_events_staged"),
    ),
    Model(
        "order_line_loss_reasons",
        "intermediate",
        "view",
        ("order_line_outcomes", "cancellation_reasons"),
    ),
    Model("stock_daily", "intermediate", "view", ("stock_levels_staged",)),
    Model("calendar_dimension", "marts", "table"),
    Model(
        "product_dimension",
        "marts",
        "table",
        ("offers_staged", "settlement_lines_staged", "order_line_outcomes"),
    ),
    Model("warehouse_dimension", "marts", "table", ("stock_daily",)),
    Model(
        "order_lines_fact",
        "marts",
        "table",
        ("order_fee_allocation", "order_line_loss_reasons", "unit_costs_staged"),
    ),
    Model("sales_daily_fact", "marts", "table", ("order_lines_fact",)),
    Model("inventory_daily_fact", "marts", "table", ("stock_daily",)),
    Model(
        "stock_sku_daily_fact", "marts", "table", ("stock_daily", "order_line_outcomes")
    ),
    Model("turnover_monthly_fact", "marts", "table"),
    Model(
        "sales_report_daily",
        "reporting",
        "view",
        ("order_lines_fact", "product_dimension"),
    ),
    Model(
        "restock_report",
        "reporting",
        "table",
        ("stock_sku_daily_fact", "product_dimension"),
    ),
    Model("stock_history_report", "reporting", "view", ("restock_report",)),
)

# Expensive intermediate results behind the views, computed once and reused by downstream models and checks.
_REUSED_MODELS = (
    "order_records",
    "priced_lines",
    "lines_with_reasons",
    "order_fees_staged",
    "business_orders_staged",
    "offers",
    "listed_skus",
    "settlement_lines_staged",
    "unit_costs_staged",
    "shelves",
    "stock_daily",
    "sku_code_attributes",
    "sales_report_daily",
    "stock_history_report",
)


@dataclass
class Build:
    """A pipeline run that reads `raw`, publishes tables to `store` and registers each model as a temporary view.

    select: the layers or models to build; unselected parents are read from the store if present.
    skip_after_error: skip models downstream of a failed error-severity check, keeping their previous version.
    incremental: restate the order line fact within its lookback window instead of rebuilding it.
    resume: test tables published by the previous build without rebuilding them. Use this to finish an
        interrupted build or retest a completed one.
    """

    raw: RawTables
    store: Store
    settings: Settings = Settings()
    select: Collection[str] = ()
    skip_after_error: bool = False
    incremental: bool = False
    resume: bool = False
    built: list[Model] = field(default_factory=list, init=False)
    skipped: list[Model] = field(default_factory=list, init=False)
    results: list[CheckResult] = field(default_factory=list, init=False)
    _suite: Suite = field(init=False, repr=False)
    _models: Models = field(init=False, repr=False)
    _published: dict[str, Future[bool]] = field(
        default_factory=dict, init=False, repr=False
    )
    _tested: dict[str, Future[list[CheckResult]]] = field(
        default_factory=dict, init=False, repr=False
    )

    def run(self) -> "Build":
        """Build and test the selected models, each as soon as its parents are ready."""
        selected = self._chosen()
        self._require_declared_columns()
        if not self.resume:
            self.store.commit(
                **{_completion_marker(model): False for model in selected}
            )
        self._suite = build_full_suite(self.settings)
        self._models = _load_stored_models(
            self.raw, self.store, self.settings, _REUSED_MODELS, leave_out=selected
        )
        # Limit check concurrency so that checks use idle capacity without delaying builds.
        with JobPool(self.raw.spark, len(selected)) as build_pool, JobPool(
            self.raw.spark, 3
        ) as test_pool:
            for model in selected:
                self._published[model.name] = build_pool.submit(self._publish, model)
                self._tested[model.name] = test_pool.submit(self._test, model.name)
            untested_names = (
                []
                if self.select
                else [name for name in self._suite if name not in self._tested]
            )
            self._tested |= {
                name: test_pool.submit(self._test, name) for name in untested_names
            }
        self.built = [model for model in selected if self._is_ready(model.name)]
        self.skipped = [model for model in selected if model not in self.built]
        self.results = [
            result for future in self._tested.values() for result in future.result()
        ]
        self.store.replace(
            CHECK_RESULTS, results_to_dataframe(self.raw.spark, self.results)
        )
        return self

    @property
    def errors(self) -> list[CheckResult]:
        """Results of the failed error-severity checks."""
        return [result for result in self.results if result.status == ERROR]

    def summary(self) -> DataFrame:
        """Return the row count of each built model, queried by its published name."""
        count_dfs = [
            self.raw.spark.table(model.name).select(
                exprs(
                    model=literal(model.name),
                    layer=literal(model.layer),
                    stored_as=literal(model.stored_as),
                    row_count="count(*)",
                )
            )
            for model in self.built
        ]
        return union_all(count_dfs)

    def _chosen(self) -> list[Model]:
        if unknown := set(self.select) - {
            selector for model in MODELS for selector in (model.name, model.layer)
        }:
            raise ValueError(f"No such layer or model: {', '.join(sorted(unknown))}")
        return [
            model
            for model in MODELS
            if not self.select or {model.name, model.layer} & set(self.select)
        ]

    def _require_declared_columns(self) -> None:
        tables = [table for table in COLUMNS if table != "landing_files"]
        with JobPool(self.raw.spark) as pool:
            missing_by_table = dict(
                zip(tables, pool.map(self.raw.missing_columns, tables))
            )
        if missing := [
            f"{table}.{column}"
            for table, columns in missing_by_table.items()
            for column in columns
        ]:
            raise CheckFailed(
                f"The raw tables lack declared columns: {', '.join(missing)}"
            )

    def _is_ready(self, name: str) -> bool:
        return name not in self._published or self._published[name].result()

    def _has_errors(self, name: str) -> bool:
        return name in self._tested and any(
            result.status == ERROR for result in self._tested[name].result()
        )

    def _publish(self, model: Model) -> bool:
        for ancestor in _get_ancestors(model):
            if not self._is_ready(ancestor) or (
                self.skip_after_error and self._has_errors(ancestor)
            ):
                log.warning("Skipping %s because of %s", model.name, ancestor)
                return False
        df = (
            self._write_table(model)
            if model.stored_as == "table"
            else self._models[model.name]
        )
        self._models.use(model.name, df)
        _register(model, self._models, self.store)
        log.info("Published %s %s", model.stored_as, model.name)
        return True

    def _write_table(self, model: Model) -> DataFrame:
        if self.store.properties.get(_completion_marker(model)):
            return self.store.read(model.name)
        if self.incremental and model.name == ORDER_FACT:
            return update_order_fact(self.store, self.raw, self.settings)
        df = self._models[model.name]
        is_balanced = model.name in BALANCED_TABLES
        change = self.store.stage(
            model.name, df, MONTHLY_PARTITIONS.get(model.name), None, is_balanced
        )
        self.store.commit(change, **{_completion_marker(model): True})
        return self.store.read(model.name)

    def _test(self, name: str) -> list[CheckResult]:
        if not self._is_ready(name):
            return []
        checks = [
            check
            for check in self._suite[name]
            if all(map(self._is_ready, check.needs))
        ]
        return run_checks(self.store, self._models, {name: checks}, f"findings_{name}")


def register_views(
    raw: RawTables,
    store: Store,
    settings: Settings = Settings(),
    only: Collection[str] | None = None,
) -> None:
    """Register a built store's tables and views for SQL queries in another session, optionally limited to `only`."""
    models = _load_stored_models(raw, store, settings)
    for model in MODELS:
        if only is None or model.name in only:
            _register(model, models, store)


def _register(model: Model, models: Models, store: Store) -> None:
    """Register a model as a temporary view. Stored daily facts get a `month` column (YYYY-MM) for partition pruning."""
    is_partitioned = (
        model.stored_as == "table"
        and model.name in MONTHLY_PARTITIONS
        and model.name in store
    )
    (
        store.read_labelled(model.name, "month")
        if is_partitioned
        else models[model.name]
    ).createOrReplaceTempView(model.name)


def _completion_marker(model: Model) -> str:
    return f"built {model.name}"


def _get_ancestors(model: Model) -> set[str]:
    return set(model.parents).union(
        *(_get_ancestors(parent) for parent in MODELS if parent.name in model.parents)
    )


def _load_stored_models(
    raw: RawTables,
    store: Store,
    settings: Settings,
    reused: Collection[str] = (),
    leave_out: Collection[Model] = (),
) -> Models:
    models = Models(raw, settings, reused)
    for model in MODELS:
        if (
            model.stored_as == "table"
            and model.name in store
            and model not in leave_out
        ):
            models.use(model.name, store.read(model.name))
    return models
