"""Write web pages to WARC 1.1 archives with a capture index, and fetch them by URL.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated: among pages with
identical payloads, the one with the smallest `page_id` is the response record and the others are revisit records.

A null `html` or `url` is treated as empty. Every row produces a record, including duplicate rows.
A page with a null id is always written as a response and is never the target of a revisit.
"""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.functions.sql import exprs
from stallbook.llm import capture_index
from stallbook.llm.arrays import MB
from stallbook.llm.groups import build_bloom_filter, with_group_aggregates
from stallbook.operators.joins import union_all
from stallbook.storage.files import TaskFolder, resolve_task_folder
from stallbook.storage.folders import Folder
from stallbook.storage.scratch import materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"
_WRITTEN_SCHEMA = pa.schema(
    {
        "url": "string",
        "place": pa.struct(
            {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
        ),
        "response_id": "string",
        "is_response": "bool",
    }
)
_FETCHED_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload": "binary",
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    block_lines: int = 1000,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) and their index to `folder`, which must be new or empty.

    Payloads under `min_revisit_bytes` are always stored, since a reference would save no space. Duplicates are detected
    by digest alone. Only candidate revisits are shuffled, keyed by page, so a common payload does not cause skew.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(folder)
    url = capture_index.sanitize_url("url")
    payload = "binary(coalesce(html, ''))"
    pages = pages.select(exprs(page_id="bigint(page_id)", url=url, payload=payload))
    pages = pages.withColumn("digest", F.sha2("payload", 256))

    eligible = pages.where(
        f"length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    ).drop("payload")
    with scratch_scope(spark):
        digests = materialize(eligible, "digests")
        duplicates = with_group_aggregates(
            digests,
            "digest",
            "page_id",
            "n > 1",
            n="count(*)",
            original="min(struct(page_id, url))",
        )
        revisits = (
            duplicates.where("page_id > original.page_id")
            .select("page_id", "digest", "original")
            .distinct()
        )
        revisits = materialize(revisits, "revisits")
        is_candidate = build_bloom_filter(revisits, "page_id")
        candidates = pages.where(is_candidate).join(
            revisits.hint("merge"), ["page_id", "digest"], "left"
        )
        records = union_all([candidates, pages.where(~is_candidate)])
        writer = partial(
            _write_archive,
            resolve_task_folder(spark, folder),
            f"{captured_at.astimezone(UTC):%Y-%m-%dT%TZ}",
        )
        written = records.mapInArrow(writer, from_arrow_schema(_WRITTEN_SCHEMA))

        # Store the payload's location in each index entry, so a revisit needs no second lookup.
        captures = materialize(written, "captures")
        resolved = with_group_aggregates(
            captures,
            "response_id",
            "place",
            response="min(IF(is_response, place, NULL))",
        )
        entry_json = "to_json(named_struct('record', place, 'response', IF(is_response, NULL, response)))"
        entries = capture_index.with_url_key(resolved).select(
            exprs("key", json=entry_json)
        )
        capture_index.write_index(
            materialize(entries, "entries"), f"{folder}/index", block_lines
        )


def fetch_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture matching a `url` once: `page_id`, `url`, `record_type`, `refers_to` and the full `payload`."""
    return _fetch(capture_index.find_urls(urls, f"{folder}/index"), folder)


def fetch_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Fetch all captures from each `domain` and its subdomains, with the same schema as `fetch_urls`."""
    return _fetch(capture_index.find_domains(domains, f"{folder}/index"), folder)


def _fetch(entries: DataFrame, folder: str) -> DataFrame:
    locations = entries.selectExpr(
        f"inline(array(from_json(json, 'record {_LOCATION_SCHEMA}, response {_LOCATION_SCHEMA}')))"
    )
    # Partition by file and byte range for locality; reading in URL order would switch archives on almost every record.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(
        num_partitions, *exprs("record.file", f"record.offset DIV {MB}")
    )
    reader = partial(_read_captures, resolve_task_folder(entries.sparkSession, folder))
    return partitioned.sortWithinPartitions("record").mapInArrow(
        reader, from_arrow_schema(_FETCHED_SCHEMA)
    )


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a retried task writes the same ids as the failed attempt."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_record(headers: dict[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return gzip.compress(
        _BLANK_LINE.join([header_bytes, block, b""]), compresslevel=4, mtime=0
    )


def _build_page_headers(page: dict, date: str) -> dict[str, object]:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    return headers


def _write_archive(
    folder: TaskFolder, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Row order varies between task attempts. Writing one file per attempt keeps the returned offsets valid.
    task = TaskContext.get()
    filename = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
    with folder.create(filename) as stream:
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(folder.uri, filename),
            "WARC-Date": date,
        }
        warcinfo["Content-Type"] = "application/warc-fields"
        offset = stream.write(_encode_record(warcinfo, b"software: stallbook\r\n"))
        for batch in chain([first_batch], batches):
            captures = []
            for page in batch.to_pylist():
                headers, is_response = (
                    _build_page_headers(page, date),
                    page["original"] is None,
                )
                record = _encode_record(
                    headers,
                    _HTTP_HEAD % len(page["payload"])
                    + (page["payload"] if is_response else b""),
                )
                captures.append(
                    {
                        "url": page["url"],
                        "place": {
                            "file": filename,
                            "offset": offset,
                            "length": len(record),
                        },
                        "response_id": headers[
                            "WARC-Record-ID" if is_response else "WARC-Refers-To"
                        ],
                        "is_response": is_response,
                    }
                )
                offset += stream.write(record)
            yield pa.RecordBatch.from_pylist(captures, _WRITTEN_SCHEMA)


def _read_captures(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_archive = lru_cache(maxsize=64)(folder.open)

    def read_record(file: str, offset: int, length: int) -> dict:
        header_bytes, _, body = gzip.decompress(
            open_archive(file).read_at(length, offset)
        ).partition(_BLANK_LINE)
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        return {
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "payload": body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
        }

    read_response = lru_cache(maxsize=8)(read_record)
    buffer, buffered_bytes = [], 0
    for locations in chain.from_iterable(batch.to_pylist() for batch in batches):
        capture = read_record(**locations["record"])
        if locations["response"]:
            response = read_response(**locations["response"])
            capture |= {
                "refers_to": response["page_id"],
                "payload": response["payload"],
            }
        buffer.append(capture)
        buffered_bytes += locations["record"]["length"] + len(capture["payload"])
        if buffered_bytes >= 8 * MB:
            yield pa.RecordBatch.from_pylist(buffer, _FETCHED_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FETCHED_SCHEMA)
