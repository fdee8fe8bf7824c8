"""Parse JSONL downloads without a fixed schema.

Spark distributes the file chunks. The top-level members of each line are extracted in Python, in a single pass,
because Spark's JSON parser reformats numbers (`1.50`, long ids) and accepts trailing content after an object.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stallbook.sources.naming import IS_JSONL, INVALID_NAME_CHARS_PATTERN
from stallbook.sources.pieces import Fetch, from_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_TYPE = pa.struct(
    [("name", pa.string()), ("kind", pa.string()), ("text", pa.string())]
)
_LINE_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "line": pa.string(), "members": pa.list_(_MEMBER_TYPE)}
)
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT_START = re.compile(r'[ \t\r]*\{[ \t\r]*(?:(?=")|(\})[ \t\r]*\Z)')
_COLON = re.compile(r"[ \t\r]*:[ \t\r]*")
_COMMA_OR_END = re.compile(r'[ \t\r]*(?:,[ \t\r]*(?=")|(\})[ \t\r]*\Z)')
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse_jsonl_records(files: DataFrame, fetch: Fetch = from_rows) -> DataFrame:
    """Parse each non-blank line of the `.jsonl` files into a row with `line_no` (1-based), `line` and `members`.

    `members` lists the normalised name, JSON type and text of each top-level member. It is null for a line that is
    not exactly one JSON object. A chunk with no non-blank lines yields one row with a null `line_no`, so that empty
    files are not dropped. Columns of `files` other than `content` are passed through.
    """
    chunks = fetch(files.where(IS_JSONL))
    passthrough_schema = chunks.drop("content", "numbered_from").schema
    return chunks.mapInArrow(
        _split_lines,
        StructType([*passthrough_schema, *from_arrow_schema(_LINE_SCHEMA)]),
    )


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )
    normalize_key = lru_cache(4096)(
        lambda key: re.sub(INVALID_NAME_CHARS_PATTERN, "_", key).strip("_").upper()
    )
    for batch in batches:
        passthrough = batch.drop_columns(["content", "numbered_from"])
        for index, (content, line_offset) in enumerate(
            zip(batch["content"], batch["numbered_from"].to_pylist())
        ):
            text = content.as_py().decode(
                "utf-8" if line_offset else "utf-8-sig", "replace"
            )
            numbered = enumerate(text.split("\n"), start=line_offset + 1)
            lines = [
                (n, line, _parse_members(line, decoder, normalize_key))
                for n, line in numbered
                if line.strip(" \t\r\f\v")
            ]
            parsed = pa.record_batch(
                list(zip(*lines or [(None, None, None)])), _LINE_SCHEMA
            )
            metadata = passthrough.take([index] * len(parsed))
            yield pa.record_batch(
                metadata.columns + parsed.columns,
                names=metadata.column_names + parsed.column_names,
            )


def _parse_members(
    line: str, decoder: json.JSONDecoder, normalize_key: Callable[[str], str]
) -> list[tuple] | None:
    members, delimiter = {}, _OBJECT_START.match(line)
    try:
        while delimiter and not delimiter[1]:
            key, position = decoder.raw_decode(line, delimiter.end())
            if not (colon := _COLON.match(line, position)):
                return None
            value, position = decoder.raw_decode(line, start := colon.end())
            json_type = _JSON_TYPE_BY_FIRST_CHAR.get(line[start], "number")
            text = (
                _LONE_SURROGATE.sub("�", value)
                if json_type == "string"
                else line[start:position]
            )
            if name := normalize_key(key):
                members[name] = (name, json_type, None if json_type == "null" else text)
            delimiter = _COMMA_OR_END.match(line, position)
    except (ValueError, RecursionError):
        return None
    return list(members.values()) if delimiter else None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
