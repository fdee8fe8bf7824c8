"""The raw tables and their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from stallbook.functions.dates import folder_name
from stallbook.functions.parsing import read_count, parse_date
from stallbook.functions.sql import exprs, literal
from stallbook.operators.joins import union_all
from stallbook.operators.latest import get_latest_per_key
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.operators.partitions import scan_in_small_tasks
from stallbook.storage.store import Store


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


LOAD_METADATA_COLUMNS = {"_loaded_at": "timestamp_ltz", "_source_file": "string"}

COLUMNS: dict[str, dict[str, str]] = {
    "orders_stats": {
        "id": "bigint",
        **_string_columns(
            "partnerorderid creationdate statusupdatedate status paymenttype buyertype currency fake"
        ),
        **_string_columns("deliveryregion items commissions payments subsidies"),
        **LOAD_METADATA_COLUMNS,
    },
    "business_orders": {
        "orderid": "bigint",
        **_string_columns(
            "programtype status substatus cancelrequested creationdate updatedate delivery"
        ),
        **_string_columns("paymenttype paymentmethod fake notes"),
        **LOAD_METADATA_COLUMNS,
    },
    "goods_realization": {
        "partner_order_id": "bigint",
        **_string_columns(
            "report_month appendix order_id shop_sku warehouse_sku offer_name order_type payment_method"
        ),
        **_string_columns(
            "vat_rate order_date shipped_date delivered_date unredeemed_received_date return_received_date"
        ),
        **_string_columns(
            "lost_received_date units_shipped units_delivered units_unredeemed units_returned"
        ),
        **_string_columns(
            "price_before_discount discount_marketplace_promo discount_bank_bonus discount_loyalty_points"
        ),
        **_string_columns(
            "price_after_discount total_before_discount total_discount total_after_discount total_vat"
        ),
        **_string_columns("redeemed_amount"),
        **LOAD_METADATA_COLUMNS,
    },
    "stock_reports": {
        **_string_columns(
            "shop_sku article product_name valid reserved available_for_order quarantine utilization"
        ),
        **_string_columns("defect expired warehouse"),
        **LOAD_METADATA_COLUMNS,
    },
    "goods_turnover": {
        **_string_columns(
            "shop_sku macroregion_name category market_sku offer_name length width height volume turnover"
        ),
        **_string_columns(
            "amount market_recommendation avg_sold_volume avg_sold_items avg_sold_volume_on_stock"
        ),
        **_string_columns("items_on_stock"),
        **LOAD_METADATA_COLUMNS,
    },
    "offer_mappings": {
        **_string_columns("snapshot_date offer mapping"),
        **LOAD_METADATA_COLUMNS,
    },
    "cogs_by_sku": {
        **_string_columns(
            "sku valid_from valid_to unit_cost cost_materials cost_manufacturing cost_print cost_label"
        ),
        **_string_columns(
            "cost_packaging cost_shipping cost_other currency cost_basis is_estimate has_cost_breakdown"
        ),
        **_string_columns(
            "batch_label batch_period batch_units product_name sku_in_catalogue source_file source_sheet note"
        ),
        **LOAD_METADATA_COLUMNS,
    },
    "warehouses": {
        "id": "bigint",
        **_string_columns("name address snapshot_date"),
        **LOAD_METADATA_COLUMNS,
    },
    "warehouse_attributes": {
        "warehouse_id": "bigint",
        **_string_columns("cluster_name warehouse_role"),
        "sort_order": "int",
    },
    "product_codes": {
        **_string_columns("code kind code_name"),
        "has_sizes": "boolean",
        "sort_order": "int",
    },
    "product_models": {
        **_string_columns("model_code model_name collection"),
        "launch_date": "date",
        "lifecycle_status": "string",
        "discontinued_date": "date",
    },
    "landing_files": {
        "file_path": "string",
        "landed_at": "timestamp_ltz",
        "content": "binary",
    },
}
MANUAL_TABLES = ("warehouse_attributes", "product_codes", "product_models")
# Landing folder overrides. By default, downloads land in a folder named after their table.
LANDING_FOLDERS = {"cogs_by_sku": "cogs"}
# Daily snapshots are highly repetitive, so a stored row compresses to a few bytes.
_DAILY_SNAPSHOT_TABLES = ("stock_reports",)
# Predicates that a downloaded record must satisfy to be included in its table.
_ROW_FILTERS = {
    "orders_stats": "id IS NOT NULL",
    "business_orders": "orderid IS NOT NULL",
}


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a raw table as DDL. Stored timestamps are UTC and are read as instants."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS[table].items())


def get_load_order_columns(raw: DataFrame) -> list[str]:
    """Return the columns that order raw records by recency, including the position in the file if available."""
    return [
        name for name in (*LOAD_METADATA_COLUMNS, "_record_no") if name in raw.columns
    ]


def with_folder_date(raw: DataFrame, date_column: str) -> DataFrame:
    """Add `date_column`, parsed from each record's folder name, and drop records without a valid date."""
    with_folder = with_columns_evaluated_once(raw, _folder=folder_name("_source_file"))
    return (
        with_columns_evaluated_once(with_folder, **{date_column: parse_date("_folder")})
        .where(f"{date_column} IS NOT NULL")
        .drop("_folder")
    )


@dataclass(frozen=True)
class RawTables:
    """The raw tables at `<folder>/<table>.parquet`, looked up by name.

    With `loads`, a table also includes the downloads incrementally loaded into that store; historical data is never
    rewritten. With `loaded_before`, it includes only records loaded before that timestamp. With `lists`, the
    `MANUAL_TABLES` are read from `<lists>/<table>.csv` instead, and a value of the wrong type raises an error.
    """

    spark: SparkSession
    folder: str
    loads: Store | None = None
    loaded_before: datetime | None = None
    lists: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, data: "RawData") -> "RawTables":
        """Create an instance from a folder path, or return `data` if it is already a `RawTables`."""
        return cls(spark, data) if isinstance(data, str) else data

    def __getitem__(self, table: str) -> DataFrame:
        def read(reader: DataFrameReader) -> DataFrame:
            return self._read(table, reader.schema(get_schema_ddl(table)))

        df = (
            scan_in_small_tasks(self.spark, read)
            if table in _DAILY_SNAPSHOT_TABLES
            else read(self.spark.read)
        )
        if "_loaded_at" not in COLUMNS[table]:
            return df
        return self._visible(
            union_all([df, self.downloaded(table)])
            if self._loaded_tables(table)
            else df
        )

    @property
    def history(self) -> "RawTables":
        """The historical tables, excluding incrementally loaded downloads."""
        return replace(self, loads=None)

    def pinned(self) -> dict[str, DataFrame]:
        """Return the tables with their file listings resolved now, so that all reads see a consistent snapshot."""
        return {table: self[table] for table in COLUMNS if table != "landing_files"}

    def with_undeclared(self, table: str, *columns: str) -> DataFrame:
        """Return the table with `_record_no` and extra string `columns`, which only downloads can populate."""
        return self._visible(
            union_all([self.history[table], self.downloaded(table, *columns)])
        )

    def downloaded(
        self, table: str, *extra_columns: str, after_version: int = 0
    ) -> DataFrame:
        """Return the valid records that loaded downloads add to the table."""
        records = self._loaded(table, extra_columns, after_version).where(
            _ROW_FILTERS.get(table, "true")
        )
        # Keep a delivery's last record within each file. Across files, its own update time can resolve duplicates.
        is_delivery = table == "business_orders"
        return (
            get_latest_per_key(records, ["orderid", "_source_file"], ["_record_no"])
            if is_delivery
            else records
        )

    def rejected(self, table: str) -> DataFrame:
        """Return the `_source_file` and `_record_no` of loaded records that fail the table's row filter."""
        return (
            self._loaded(table)
            .where(f"NOT {_ROW_FILTERS.get(table, 'true')}")
            .select("_source_file", "_record_no")
        )

    def mark(self, now: datetime) -> dict:
        """Return the watermark for a job running at `now`, to store with its result and pass to `news` next run."""
        return {
            "time": now.isoformat(),
            "version": self.loads.version if self.loads else 0,
        }

    def news(self, table: str, watermark: dict) -> DataFrame:
        """Return the records added since `watermark`, possibly with duplicates.

        A download is timestamped when it lands, which can be long before it is loaded, so records committed
        to the store after the watermark's version are included too.
        """
        recent = self[table].where(
            f"_loaded_at >= {literal(datetime.fromisoformat(watermark['time']))}"
        )
        if not self.has_loaded(table, watermark):
            return recent
        return union_all(
            [
                recent,
                self._visible(
                    self.downloaded(table, after_version=watermark.get("version", 0))
                ),
            ]
        )

    def has_loaded(self, table: str, watermark: dict) -> bool:
        """Return whether any download of the table was loaded into the store since `watermark`."""
        return any(
            self.loads.has_grown(name, watermark.get("version", 0))
            for name in self._loaded_tables(table)
        )

    def stored_columns(self, table: str) -> list[str]:
        """Return the columns actually present in the table's files."""
        return self._read(table, self.spark.read).columns

    def missing_columns(self, table: str) -> list[str]:
        """Return the declared columns that are missing from the files and would silently read as null."""
        stored = {name.lower() for name in self.stored_columns(table)}
        return [name for name in COLUMNS[table] if name not in stored]

    def _visible(self, df: DataFrame) -> DataFrame:
        return (
            df.where(f"_loaded_at < {literal(self.loaded_before)}")
            if self.loaded_before
            else df
        )

    def _loaded_tables(self, table: str) -> list[str]:
        stored = self.loads.tables if self.loads else ()
        return [name for name in stored if f"{name}_".startswith(f"{table.upper()}_")]

    def _loaded(
        self, table: str, extra_columns: Sequence[str] = (), after_version: int = 0
    ) -> DataFrame:
        columns = COLUMNS[table] | dict.fromkeys(extra_columns, "string")
        nulls = {
            name: f"CAST(NULL AS {sql_type})" for name, sql_type in columns.items()
        }
        loaded_dfs = (
            self.loads.read(name, after_version=after_version)
            for name in self._loaded_tables(table)
        )
        empty_df = (
            self.spark.range(1)
            .select(exprs(**nulls, _record_no="bigint(NULL)"))
            .where("false")
        )
        return union_all(
            [empty_df, *(_conform_to_schema(df, table, columns) for df in loaded_dfs)]
        )

    def _read(self, table: str, reader: DataFrameReader) -> DataFrame:
        if self.lists and table in MANUAL_TABLES:
            return reader.csv(
                f"{self.lists}/{table}.csv",
                header=True,
                enforceSchema=False,
                mode="FAILFAST",
                escape='"',
            )
        return reader.parquet(f"{self.folder}/{table}.parquet")


# A query's input: the path of the raw tables' folder, or a `RawTables` that can also include loaded downloads.
RawData = str | RawTables


def _conform_to_schema(
    df: DataFrame, table: str, schema: Mapping[str, str]
) -> DataFrame:
    """Filter all-string loaded records to the table's landing folder and convert them to its declared schema."""
    source_columns = {name.lower() for name in df.columns}
    columns = {
        name: read_count(name) if sql_type == "bigint" else name
        for name, sql_type in schema.items()
        if name in source_columns
    }
    table_records = df.where(
        f"startswith(_source_file, '{LANDING_FOLDERS.get(table, table)}/')"
    )
    return table_records.select(exprs(**columns, _record_no="_record_no"))
