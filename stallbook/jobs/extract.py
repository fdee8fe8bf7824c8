"""Export the dashboard sources as a consistent, dated snapshot."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, literal, sum_or_zero
from stallbook.operators.joins import join_lookup, union_all
from stallbook.parallel import JobPool
from stallbook.plans.layouts import (
    BALANCED_TABLES,
    MONTHLY_PARTITIONS,
    PRODUCT_NAME_COLUMNS,
)
from stallbook.plans.models import Models
from stallbook.quality.checks import CheckFailed
from stallbook.settings import Settings
from stallbook.sources.tables import RawTables
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Change, Store

log = logging.getLogger(__name__)

# Maps each source to the units and date expressions used for its control totals.
SOURCES = {
    "sales_report_daily": ("units_delivered", "event_date"),
    "restock_report": ("units_available_sod", "date(NULL)"),
    "stock_history_report": ("units_ordered", "date_day"),
}
# These models already join the same product names, so they are written without another lookup.
_NAMED_SOURCES = ("stock_history_report",)
_SHARED_STEPS = (
    "priced_lines",
    "order_lines_fact",
    "products",
    "listed_skus",
    "stock_sku_daily_fact",
)


def write_extract(
    raw: RawTables,
    folder: str,
    extract_date: date,
    settings: Settings = Settings(),
    quota_rows: int = 1_000_000,
    quota_bytes: int = 50_000_000,
) -> DataFrame:
    """Write `SOURCES` to the store at `<folder>/<extract_date>` and return control totals per source and SKU.

    Raw files are listed once and all sources are committed atomically, so they reflect the same snapshot. A source
    that exceeds the dashboard quota is still written in full, with a warning.
    """
    store = Store(raw.spark, f"{folder.rstrip('/')}/{extract_date.isoformat()}")
    models = Models(raw.pinned(), settings, _SHARED_STEPS)
    models.prepare(raw.spark, *_SHARED_STEPS)
    product_names = models.products.select("sku", *PRODUCT_NAME_COLUMNS)

    def stage_source(source: str) -> tuple[Change, int]:
        extract_df = report_df = models[source]
        if source not in _NAMED_SOURCES:
            report_df = materialize(report_df, source)
            extract_df = join_lookup(
                report_df.drop(*PRODUCT_NAME_COLUMNS),
                product_names,
                ["sku"],
                spread_by=SOURCES[source][1],
            )
        change = store.stage(
            source,
            extract_df,
            MONTHLY_PARTITIONS.get(source),
            is_balanced=source in BALANCED_TABLES,
        )
        row_count = store.preview(change).count()
        size_bytes = store.stored_bytes(change)
        if row_count != report_df.count() or not all(
            name.isascii() for name in extract_df.columns
        ):
            raise CheckFailed(
                f"The extract of {source} has other rows than the report, or a name that is not ASCII"
            )
        if row_count > quota_rows or size_bytes > quota_bytes:
            log.warning(
                "The extract of %s is over the quota: %d rows, %d bytes",
                source,
                row_count,
                size_bytes,
            )
        return change, row_count

    with JobPool(raw.spark) as pool:
        changes, row_counts = zip(*pool.map(stage_source, SOURCES))
    store.commit(*changes)
    totals = (_compute_control_totals(source, store.read(source)) for source in SOURCES)
    return union_all(
        [
            df.withColumn("is_over_quota", F.lit(n > quota_rows))
            for df, n in zip(totals, row_counts)
        ]
    )


def _compute_control_totals(source: str, df: DataFrame) -> DataFrame:
    units_expr, date_expr = SOURCES[source]
    totals = exprs(
        row_count="count(*)",
        units=sum_or_zero(units_expr),
        first_date=f"min({date_expr})",
        last_date=f"max({date_expr})",
    )
    return df.groupBy(*exprs(source=literal(source)), "sku", *PRODUCT_NAME_COLUMNS).agg(
        *totals
    )
