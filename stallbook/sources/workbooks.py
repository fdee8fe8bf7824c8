"""Read XLSX workbooks in parallel, one file at a time in each task."""

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

IS_WORKBOOK = "endswith(file_path, '.xlsx')"

_SHEET_MEMBER = re.compile(r"xl/worksheets/sheet([0-9]{1,9})\.xml")
_STRINGS_MEMBER = "xl/sharedStrings.xml"
_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def read_workbook_rows(files: DataFrame) -> DataFrame:
    """Return one row per stored row of every sheet, with `sheet_no`, `row_no` (1-based) and its raw `cells`.

    A workbook that cannot be fully parsed yields a single row instead, with only `file_path` and `error` set.
    """
    # Parsing costs far more than shuffling the compressed bytes, so repartition first to balance the tasks.
    workbooks = (
        files.where(IS_WORKBOOK).select("file_path", "content").repartition("file_path")
    )
    return workbooks.mapInArrow(_read_workbooks, from_arrow_schema(_ROW_SCHEMA))


def get_unreadable_workbooks(rows: DataFrame) -> DataFrame:
    """Return the path and error of each file that `read_workbook_rows` could not read."""
    return rows.where("error IS NOT NULL").select("file_path", "error")


def _read_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            try:
                rows = list(_iter_sheet_rows(content.as_py()))
            except MemoryError:
                raise
            except Exception as error:
                # Corrupt archives fail in many ways (zip, inflate, XML, string index); treat them all as unreadable.
                rows = [{"error": ascii(error)}]
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, **row} for row in rows], _ROW_SCHEMA
            )


def _iter_sheet_rows(content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = dict.fromkeys(archive.namelist())
        string_items = (
            _iter_elements(archive, _STRINGS_MEMBER, "si")
            if _STRINGS_MEMBER in members
            else ()
        )
        shared_strings = dict(enumerate(map(_extract_rich_text, string_items)))
        if not (
            sheet_matches := list(filter(None, map(_SHEET_MEMBER.fullmatch, members)))
        ):
            raise ValueError("the archive holds no sheet")
        for sheet_match in sheet_matches:
            for row_no, row in enumerate(
                _iter_elements(archive, sheet_match[0], "row"), start=1
            ):
                cells = [
                    _extract_cell_text(cell, shared_strings)
                    for cell in _find_children(row, "c")
                ]
                yield {
                    "sheet_no": int(sheet_match[1]),
                    "row_no": row_no,
                    "cells": cells,
                }


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the `tag` elements of an archive member, releasing each after use."""
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    return [child for child in element if child.tag.rpartition("}")[2] == tag]


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for run in (item, *_find_children(item, "r"))
        for node in _find_children(run, "t")
    )


def _extract_cell_text(
    cell: ElementTree.Element, shared_strings: dict[int, str]
) -> str:
    if cell.get("t") == "inlineStr":
        return "".join(map(_extract_rich_text, _find_children(cell, "is")))
    value = "".join(node.text or "" for node in _find_children(cell, "v"))
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value
