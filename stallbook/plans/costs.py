"""Parse and validate the seller's manually maintained cost file.

A typo here would look like a missing cost and inflate the margin, so unlike the marketplace exports this file
is parsed strictly: a row with an unparseable value is rejected rather than having the value coerced to null.
"""

from pyspark.sql import DataFrame

from stallbook.functions.parsing import (
    read_count,
    parse_date,
    read_decimal,
    parse_boolean,
)
from stallbook.functions.sql import exprs, case_when
from stallbook.operators.latest import get_latest_file_version, get_latest_per_key
from stallbook.operators.nested import with_columns_evaluated_once

COST_ITEMS = (
    "cost_materials",
    "cost_manufacturing",
    "cost_print",
    "cost_label",
    "cost_packaging",
    "cost_shipping",
    "cost_other",
)
# Staging columns exposed for ad-hoc analysis. The last five do not affect margins, so they are not validated.
COST_DETAILS = {
    **{item: f"typed_{item}" for item in COST_ITEMS},
    "has_cost_breakdown": parse_boolean("has_cost_breakdown"),
    "batch_label": "batch_label",
    "batch_period": "batch_period",
    "batch_units": read_count("batch_units"),
    "note": "note",
}
_REQUIRED_COLUMNS = ("sku", "valid_from", "unit_cost")
_PARSE_EXPRS = {
    "sku": "sku",
    "valid_from": parse_date("valid_from"),
    "valid_to": parse_date("valid_to"),
    **{name: read_decimal(name, 18, 4) for name in ("unit_cost", *COST_ITEMS)},
    "is_estimate": parse_boolean("is_estimate"),
    "sku_in_catalogue": parse_boolean("sku_in_catalogue"),
}


def stage_unit_costs(raw: DataFrame) -> DataFrame:
    """Return the valid cost versions from the latest file, deduplicated by SKU and start date."""
    versions = (
        _validate_latest_file(raw)
        .where("offending_column IS NULL")
        .select(
            exprs(
                "sku",
                valid_from="typed_valid_from",
                valid_to="typed_valid_to",
                unit_cost="typed_unit_cost",
                cost_items_total=f"try_cast({' + '.join(f'typed_{item}' for item in COST_ITEMS)} AS DECIMAL(18, 4))",
                currency="currency",
                cost_basis="cost_basis",
                is_estimate="typed_is_estimate",
                sku_in_catalogue="typed_sku_in_catalogue",
                **COST_DETAILS,
            )
        )
    )
    # Among duplicates, keep the highest unit cost; the other columns are only deterministic tie-breakers.
    order_by = [
        "unit_cost",
        "valid_to",
        "is_estimate",
        "cost_basis",
        "currency",
        "sku_in_catalogue",
        "cost_items_total",
    ]
    return get_latest_per_key(
        versions,
        ["sku", "valid_from"],
        [*order_by, f"struct({', '.join(COST_DETAILS)})"],
    )


def get_rejected_cost_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected rows from the latest file with their raw values and first `offending_column`."""
    return (
        _validate_latest_file(raw)
        .where("offending_column IS NOT NULL")
        .selectExpr("offending_column", *raw.columns)
    )


def _validate_latest_file(raw: DataFrame) -> DataFrame:
    latest_file = get_latest_file_version(raw, "_source_file", "_loaded_at")
    typed = with_columns_evaluated_once(
        latest_file, **{f"typed_{name}": expr for name, expr in _PARSE_EXPRS.items()}
    )
    error_conditions = {
        name: f"typed_{name} IS NULL"
        + ("" if name in _REQUIRED_COLUMNS else f" AND {name} IS NOT NULL")
        for name in _PARSE_EXPRS
    }
    return with_columns_evaluated_once(
        typed, offending_column=case_when(error_conditions)
    )
