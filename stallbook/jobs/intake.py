"""Ingest files that need extra processing: accounting workbooks and the seller's manually maintained lists."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.plans.costs import get_rejected_cost_rows, stage_unit_costs
from stallbook.plans.report_files import parse_design_lists
from stallbook.quality.checks import CheckFailed
from stallbook.sources.settlement_sheets import parse_appendix_records
from stallbook.sources.workbooks import get_unreadable_workbooks, read_workbook_rows
from stallbook.storage.files import write_files
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store

log = logging.getLogger(__name__)

UNREADABLE_WORKBOOKS = "unreadable_workbooks"
DESIGN_LISTS = "design_lists"
REJECTED_DESIGNS = "rejected_design_rows"
REJECTED_COSTS = "rejected_cost_rows"


def read_workbooks(store: Store, files: DataFrame) -> DataFrame:
    """Return the sheet rows of readable workbooks and record unreadable ones in `UNREADABLE_WORKBOOKS`."""
    sheet_rows = materialize(read_workbook_rows(files), "workbook-rows")
    store.replace(UNREADABLE_WORKBOOKS, get_unreadable_workbooks(sheet_rows))
    return sheet_rows.where("error IS NULL")


def convert_workbooks(
    store: Store,
    files: DataFrame,
    csv_folder: str,
    header_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `<csv_folder>/<workbook path without .xlsx>/<appendix>.csv` and return the parsed records."""
    records = parse_appendix_records(read_workbooks(store, files), header_mapping)
    header = "concat(array('REPORT_MONTH', 'APPENDIX'), columns)"
    fields = f"IF(record_no = 0, {header}, concat(array(coalesce(report_month, ''), appendix), cells))"
    quoted_field = (
        r"""IF(f RLIKE r'[",\r\n]', concat('"', replace(f, '"', '""'), '"'), f)"""
    )
    csv_lines = records.select(
        exprs(
            file_path=r"concat(regexp_replace(file_path, r'\.xlsx\z', '/'), appendix, '.csv')",
            chunk_no="record_no",
            content=rf"binary(concat(array_join(transform({fields}, f -> {quoted_field}), ','), '\r\n'))",
        )
    )
    log.info("Wrote %d CSV files to %s", write_files(csv_lines, csv_folder), csv_folder)
    return records.where("record_no > 0")


def load_design_lists(store: Store, files: DataFrame) -> DataFrame:
    """Publish valid rows from the uploaded design lists, quarantine invalid rows, and return both."""
    records = materialize(parse_design_lists(files), "design-lists")
    store.commit(
        store.stage(DESIGN_LISTS, records.where("problem IS NULL").drop("problem")),
        store.stage(REJECTED_DESIGNS, records.where("problem IS NOT NULL")),
    )
    return records


def accept_cost_file(
    store: Store, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Stage the latest cost file and quarantine rejected rows. If `strict`, any rejected row raises `CheckFailed`."""
    rejected_df = store.replace(REJECTED_COSTS, get_rejected_cost_rows(raw_df))
    if strict and (count := rejected_df.count()):
        raise CheckFailed(
            f"{count} rows of the newest cost file were rejected; see {REJECTED_COSTS} in {store.root}"
        )
    return stage_unit_costs(raw_df)
