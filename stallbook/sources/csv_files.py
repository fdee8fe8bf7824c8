"""Parser for CSV downloads whose separator and columns vary by file.

Spark's CSV source requires a single dialect and header per read. This parser tracks both as per-row values, so
any mix of files can be parsed in a single pass inside the JVM.
"""

from pyspark.sql import DataFrame

from stallbook.functions.parsing import decode_utf8
from stallbook.functions.sql import exprs, struct_of
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.sources.naming import IS_CSV, column_name
from stallbook.sources.pieces import QUOTED_TEXT, Fetch, from_rows, record_pattern


def _field_pattern(separator: str) -> str:
    return rf'(?:"{QUOTED_TEXT}"?)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _split_records(separator: str) -> str:
    return f"regexp_extract_all(text, r'{record_pattern(separator)}', 0)"


def _split_fields(record: str) -> str:
    def split_on(separator: str) -> str:
        return f"regexp_extract_all(concat('{separator}', {record}), r'{separator}({_field_pattern(separator)})', 1)"

    unescaped_text = (
        f"""replace(regexp_extract(f, '^"({QUOTED_TEXT})', 1), '""', '"')"""
    )
    trailing_text = f"""regexp_replace(f, '^"{QUOTED_TEXT}"?', '')"""
    fields = f"IF(has_semicolons, {split_on(';')}, {split_on(',')})"
    return f"""transform({fields}, f -> IF(startswith(f, '"'), concat({unescaped_text}, {trailing_text}), f))"""


def parse_csv_records(files: DataFrame, fetch: Fetch = from_rows) -> DataFrame:
    """Parse `.csv` files into one row per record, with a 1-based `record_no` and `fields` keyed by column name.

    Empty and missing fields are null. Extra fields and columns with empty or duplicate names are dropped.
    A file with no records produces one row with a null `record_no`, so that the file and its header are
    preserved. All columns of `files` except `content` are passed through.
    """
    chunks = fetch(files.where(IS_CSV))
    passthrough_cols = [name for name in chunks.columns if name != "content"]
    decoded = with_columns_evaluated_once(chunks, text=decode_utf8("content"))
    first_line = r"substring_index(trim(LEADING '\r\n' FROM text), '\n', 1)"
    is_semicolon_separated = (
        f"length(replace({first_line}, ';')) < length(replace({first_line}, ','))"
    )
    with_records = with_columns_evaluated_once(
        with_columns_evaluated_once(decoded, has_semicolons=is_semicolon_separated),
        records=f"IF(has_semicolons, {_split_records(';')}, {_split_records(',')})",
    )
    with_headers = with_columns_evaluated_once(
        with_records,
        headings=f"transform({_split_fields('get(records, 0)')}, h -> {column_name('h')})",
    )
    valid_names = "transform(headings, (h, i) -> IF(h != '' AND array_position(headings, h) = i + 1, h, NULL))"
    records = with_headers.select(
        exprs(*passthrough_cols, "has_semicolons", "records", names=valid_names)
    ).selectExpr(
        *passthrough_cols,
        "has_semicolons",
        "names",
        "posexplode_outer(slice(records, 2, size(records))) AS (i, record)",
    )

    cell = struct_of(name="name", text="IF(text = '', NULL, text)")
    cells = f"""zip_with(names, {_split_fields("coalesce(record, '')")}, (name, text) -> {cell})"""
    fields = f"map_from_entries(filter({cells}, cell -> cell.name IS NOT NULL))"
    output_cols = exprs(
        *passthrough_cols, record_no="numbered_from + i + 1", fields="fields"
    )
    return (
        with_columns_evaluated_once(records, fields=fields)
        .select(output_cols)
        .drop("numbered_from")
    )
