"""A two-level index of web captures by URL.

`key json` lines are sorted by reversed-host key and stored in gzip blocks with a fixed line count (`NNNNNN.cdx.gz`).
Each file has a sparse block directory (`NNNNNN.idx`) listing the first key, last key, offset and length of each
block. A lookup binary-searches the directory and reads only the byte ranges of the blocks it needs.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.functions.sql import exprs
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.storage.files import TaskFolder, resolve_task_folder

# Capture groups: host, port, path, query.
_URL_PATTERN = r"r'^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)'"
_BLOCK_REQUEST_SCHEMA = pa.schema(
    {
        "file": "string",
        "offset": "int64",
        "length": "int64",
        "low": "string",
        "high": "string",
    }
)


def sanitize_url(url: str) -> str:
    """Build SQL for a header- and index-safe URL: escape spaces, strip control characters and map null to empty."""
    return rf"regexp_replace(replace(trim(make_valid_utf8(coalesce({url}, ''))), ' ', '%20'), r'\p{{Cntrl}}', '')"


def with_url_key(df: DataFrame) -> DataFrame:
    """Add `key`, the sortable form of `url`: `https://www.Shop.example/a?y=1&x=2#top` is `example,shop)/a?x=2&y=1`.

    Case, scheme, user, a leading `www`, default ports, the order of parameters and the fragment are ignored.
    Any text has a key; that of a null or empty URL is `)/`.
    """
    groups = enumerate(("_host", "_port", "_path", "_query"), start=1)
    url_parts = {
        name: f"regexp_extract(_url, {_URL_PATTERN}, {group})" for group, name in groups
    }
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, _url=f"lower({sanitize_url('url')})"),
        **url_parts,
    )
    key_expr = r"""concat(
        array_join(reverse(split(regexp_replace(_host, r'^www\d*\.|\.$', ''), r'\.')), ','),
        IF(_port IN (':', ':80', ':443'), '', _port),
        ')',
        IF(_path = '', '/', _path),
        IF(_query = '', '', concat('?', array_join(sort_array(split(_query, '&')), '&'))))"""
    return parsed_df.select(exprs("*", key=key_expr)).drop("_url", *url_parts)


def write_index(entries: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write an index of `key` and `json` rows. Range partitioning on both lets one URL's captures span tasks."""
    lines = (
        entries.select(exprs(line="concat(key, ' ', json)"))
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    writer = partial(
        _write_blocks, resolve_task_folder(entries.sparkSession, folder), block_lines
    )
    lines.mapInArrow(
        writer, "first_key string, last_key string, file string"
    ).write.parquet(f"{folder}/files")


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return `key` and `json` for entries matching the key of any `url`. Duplicate URLs do not duplicate results."""
    return _find_in_key_ranges(
        with_url_key(urls.select("url")).select(exprs(low="key", high="key")), folder
    )


def find_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Return entries for each distinct `domain` and its subdomains, which sort together by reversed host."""
    hosts = with_url_key(domains.select(exprs(url="domain"))).select(
        exprs(host="substring_index(key, ')', 1)")
    )
    # A host is followed by `)`, by `,` and a subdomain, or by `:` and a port.
    # The upper bounds `-` and `;` are the ASCII successors of `,` and `:`.
    key_ranges = (
        "stack(2, host || ')', host || '-', host || ':', host || ';') AS (low, high)"
    )
    return _find_in_key_ranges(hosts.selectExpr(key_ranges), folder)


def _find_in_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return each entry whose key is in any inclusive [`low`, `high`] range, exactly once.

    Matching blocks are located first, then distributed across tasks for reading.
    """
    spark = key_ranges.sparkSession
    task_folder = resolve_task_folder(spark, folder)
    # Collects only one row per task that wrote the index.
    files = sorted(map(tuple, spark.read.parquet(f"{folder}/files").collect()))
    sorted_ranges = (
        key_ranges.distinct().repartitionByRange("low").sortWithinPartitions("low")
    )
    requests = sorted_ranges.mapInArrow(
        partial(_search_directories, task_folder, files),
        from_arrow_schema(_BLOCK_REQUEST_SCHEMA),
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests_by_block = requests.repartition(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return requests_by_block.mapInArrow(
        partial(_read_blocks, task_folder), "key string, json string"
    )


def _write_blocks(
    folder: TaskFolder, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches), block_lines
    )
    if (first_block := next(blocks, None)) is None:
        return
    name = f"{TaskContext.get().partitionId():06d}"
    directory = []
    offset = 0
    with folder.create(f"{name}.cdx.gz") as stream:
        for lines in chain([first_block], blocks):
            content = gzip.compress(
                "".join(f"{line}\n" for line in lines).encode(),
                compresslevel=6,
                mtime=0,
            )
            directory.append(
                (
                    lines[0].partition(" ")[0],
                    lines[-1].partition(" ")[0],
                    offset,
                    len(content),
                )
            )
            offset += stream.write(content)
    with folder.create(f"{name}.idx") as stream:
        stream.write(
            "".join(" ".join(map(str, block)) + "\n" for block in directory).encode()
        )
    yield pa.record_batch(
        {"first_key": [directory[0][0]], "last_key": [directory[-1][1]], "file": [name]}
    )


def _find_overlapping(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the spans overlapping [`low`, `high`]. `spans` must be sorted `(first_key, last_key, ...)` items."""
    return spans[
        bisect_left(spans, low, key=itemgetter(1)) : bisect_right(
            spans, high, key=itemgetter(0)
        )
    ]


def _fields(content: bytes, max_splits: int) -> list[list[str]]:
    return [line.split(" ", max_splits) for line in content.decode().split("\n")[:-1]]


def _search_directories(
    folder: TaskFolder, files: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def read_block_directory(name: str) -> list[list[str]]:
        with folder.open(f"{name}.idx") as file:
            return _fields(file.readall(), 3)

    requests = (
        {"file": name, "offset": int(offset), "length": int(length), **key_range}
        for batch in batches
        for key_range in batch.to_pylist()
        for _, _, name in _find_overlapping(files, **key_range)
        for _, _, offset, length in _find_overlapping(
            read_block_directory(name), **key_range
        )
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), _BLOCK_REQUEST_SCHEMA)
        for chunk in batched(requests, 10_000)
    )


def _read_blocks(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (name, offset, length), block_requests in groupby(
        requests, itemgetter("file", "offset", "length")
    ):
        with folder.open(f"{name}.cdx.gz") as file:
            keys, entries = zip(
                *_fields(gzip.decompress(file.read_at(length, offset)), 1)
            )
        matched_indices = {
            i
            for request in block_requests
            for i in range(
                bisect_left(keys, request["low"]), bisect_right(keys, request["high"])
            )
        }
        yield pa.record_batch({"key": keys, "json": entries}).take(
            pa.array(sorted(matched_indices), pa.int64())
        )
