"""SQL expressions that normalise column names and map files to raw tables."""

INVALID_NAME_CHARS_PATTERN = "[^A-Za-z0-9]+"

IS_CSV = "endswith(file_path, '.csv')"
IS_JSONL = "endswith(file_path, '.jsonl')"
IS_LOADABLE = f"({IS_CSV} OR {IS_JSONL})"


def column_name(heading: str) -> str:
    """Build SQL that uppercases a heading and joins its runs of ASCII letters and digits with a single `_`."""
    return f"upper(btrim(regexp_replace({heading}, '{INVALID_NAME_CHARS_PATTERN}', '_'), '_'))"


def table_name(path: str) -> str:
    """Build SQL for a download's raw table name: its report folder, plus the sheet (file name) for CSV."""
    report = f"upper(substring_index({path}, '/', 1))"
    sheet = column_name(
        f"substring_index(left({path}, length({path}) - length('.csv')), '/', -1)"
    )
    return f"IF(endswith({path}, '.csv'), concat({report}, '_', {sheet}), {report})"


def is_sheet_of(report: str, file_name: str) -> str:
    """Build a SQL predicate on `file_path` that matches `file_name` in any download of `report`."""
    return (
        f"(startswith(file_path, '{report}/') AND endswith(file_path, '/{file_name}'))"
    )
