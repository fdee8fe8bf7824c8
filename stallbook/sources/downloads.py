"""Read downloads as rows of `file_path`, `landed_at` and `content`, and parse their records."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.sql import exprs
from stallbook.sources.csv_files import parse_csv_records
from stallbook.sources.jsonl_files import parse_jsonl_records
from stallbook.sources.naming import table_name
from stallbook.sources.pieces import Fetch, from_rows
from stallbook.storage.files import list_files, with_content
from stallbook.storage.folders import Folder
from stallbook.storage.scratch import materialize


def list_downloads(
    spark: SparkSession, folder: str, landing_times: DataFrame | None = None
) -> DataFrame:
    """Snapshot the `file_path`, `landed_at` and `size` of all files under a landing folder, without opening them.

    `landed_at` comes from the downloader's `landing_times` log, falling back to the file's modification time.
    """
    files = list_files(spark, folder)
    if landing_times is None:
        return materialize(
            files.withColumnRenamed("modified_at", "landed_at"), "listing"
        )
    with_landing_times = files.join(
        landing_times.select("file_path", "landed_at"), "file_path", "left"
    )
    return materialize(
        with_landing_times.select(
            exprs("file_path", "size", landed_at="nvl(landed_at, modified_at)")
        ),
        "listing",
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files by path or glob pattern from a single file system.

    `file_path` is relative to a common ancestor directory and includes at least two directories and the file name.
    """
    matches_by_path = {path: Folder(spark, path).matching_files() for path in paths}
    if unmatched := [path for path, files in matches_by_path.items() if not files]:
        raise FileNotFoundError(", ".join(unmatched))
    sizes = {
        uri: size for files in matches_by_path.values() for uri, size in files.items()
    }
    # Keep the leading segments of a qualified URI (scheme and authority), which identify its file system.
    ancestors = [
        uri.split("/")[: max(uri.count("/") - 2, 3 if "://" in uri else 1)]
        for uri in sizes
    ]
    root = "/".join(posixpath.commonprefix(ancestors)) + "/"
    listing = [(uri.removeprefix(root), size) for uri, size in sizes.items()]
    return with_content(
        spark.createDataFrame(listing, "file_path string, size bigint"), root
    )


def parse_download_records(files: DataFrame, fetch: Fetch = from_rows) -> DataFrame:
    """Parse CSV and JSONL downloads into a common schema, tagging each record with its target `table_name`.

    `fields` maps column names to strings, with nested values serialized as JSON. JSONL rows include the raw `line`,
    and `is_rejected` flags malformed records. An empty file produces one row with a null `record_no`.
    """
    metadata_cols = ("file_path", "landed_at")
    csv_records = parse_csv_records(files, fetch).select(
        exprs(
            *metadata_cols,
            "record_no",
            "fields",
            line="string(NULL)",
            is_rejected="false",
        )
    )
    jsonl_records = parse_jsonl_records(files, fetch).select(
        exprs(
            *metadata_cols,
            record_no="line_no",
            fields="map_from_arrays(members.name, members.text)",
            line="line",
            is_rejected="line_no IS NOT NULL AND members IS NULL",
        )
    )
    return csv_records.unionByName(jsonl_records).select(
        exprs("*", table_name=table_name("file_path"))
    )
