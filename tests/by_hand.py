"""Standard-library reference parsers that read one download at a time, used to validate the Spark readers."""

import csv
import html
import io
import json
import re
import zipfile

import pyarrow.parquet as pq


def read_landing_files(folder, suffix=""):
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    return [file for file in files if file["file_path"].endswith(suffix)]


def normalise_header(header):
    return "_".join(re.findall("[A-Za-z0-9]+", header)).upper()


def read_csv(content):
    """Parse a CSV file into its column names and records."""
    text = content.decode("utf-8-sig", "replace")
    first_line = text.lstrip("\r\n").split("\n")[0]
    delimiter = ";" if first_line.count(";") > first_line.count(",") else ","
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ] or [[]]
    names = [normalise_header(raw_name) for raw_name in header]
    positions = {name: names.index(name) for name in names if name}
    padded_rows = (row + [""] * len(names) for row in rows)
    return list(positions), [
        {name: row[i] or None for name, i in positions.items()} for row in padded_rows
    ]


def read_jsonl(content):
    """Parse a JSONL file into records keyed by line number, with None for rejected lines."""
    records = {}
    for line_no, line in enumerate(
        content.decode("utf-8-sig", "replace").split("\n"), start=1
    ):
        if line.strip():
            try:
                records[line_no] = {
                    normalise_header(key): value
                    for key, value in json.loads(line).items()
                    if normalise_header(key)
                }
            except (ValueError, AttributeError):
                records[line_no] = None
    return records


def read_workbook(content):
    """Extract the rows of each sheet using regular expressions. Only simple workbooks are supported."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {name: archive.read(name).decode() for name in archive.namelist()}

    def find_elements(tag, xml):
        return [
            match[0]
            for match in re.finditer(
                rf"<{tag}\b[^>]*/>|<{tag}\b.*?</{tag}>", xml, re.DOTALL
            )
        ]

    def get_text(element):
        return html.unescape(re.sub("<[^>]*>", "", element))

    shared_strings = [
        get_text(item)
        for item in find_elements("si", members.get("xl/sharedStrings.xml", ""))
    ]
    return {
        int(re.sub(r"\D", "", name)): [
            [
                (
                    shared_strings[int(get_text(cell))]
                    if ' t="s"' in cell
                    else get_text(cell)
                )
                for cell in find_elements("c", row)
            ]
            for row in find_elements("row", xml)
        ]
        for name, xml in members.items()
        if name.startswith("xl/worksheets/sheet")
    }


def read_download(file):
    """Return the raw table name, column names, records and rejected line count for a CSV or JSONL file."""
    segments = file["file_path"].split("/")
    if file["file_path"].endswith(".csv"):
        return (
            f"{segments[0].upper()}_{normalise_header(segments[-1][:-4])}",
            *read_csv(file["content"]),
            0,
        )
    lines = list(read_jsonl(file["content"]).values())
    records = [record for record in lines if record is not None]
    return (
        segments[0].upper(),
        {name for record in records for name in record},
        records,
        len(lines) - len(records),
    )


def build_load_report(files):
    """Return each file's path, table, record count, rejected line count, landing time and table column count."""
    loads = [(file, *read_download(file)) for file in files]
    columns = {table: {"_LOADED_AT", "_SOURCE_FILE"} for _, table, *_ in loads}
    for file, table, names, _, _ in loads:
        columns[table] |= {
            *names,
            *["_RAW_JSON"] * file["file_path"].endswith(".jsonl"),
        }
    return sorted(
        (
            file["file_path"],
            table,
            len(records),
            rejected_count,
            file["landed_at"],
            len(columns[table]),
        )
        for file, table, _, records, rejected_count in loads
    )
