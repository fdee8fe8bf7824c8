"""Deduplicate runs of lines using winnowing fingerprints. All processing stays in the JVM.

A run is `min_lines` consecutive lines, or fewer if they total at least `min_chars` characters. A line counts as at
least four characters per word, so by default fifty words always form a run. Lines are trimmed before comparison,
and blank lines are skipped. A run is removed if the same lines occur earlier, either in a document with a smaller
`doc_id` or in the same document. The first occurrence is kept, as are short lines that repeat in isolation.

1. Take the shortest run starting at each line as a window, and its minimum line hash as a fingerprint. Identical
   runs contain identical windows, so every repeat is guaranteed to share a fingerprint with its first occurrence.
2. Join positions on fingerprint. Most fingerprints are unique and are filtered out.
3. Expand each remaining position into the runs that contain it, and keep those that match a run at an earlier
   position with the same fingerprint. Positions are compared by grouping, never pairwise.
4. Merge overlapping runs into repeats of any length and remove them from the text.

Null and empty texts are unchanged. Rows with the same id and text count as one document and get the same result.
Null ids sort first, and different texts with the same id are ordered by hash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, struct_of
from stallbook.llm.groups import build_bloom_filter, with_group_aggregates
from stallbook.operators.joins import union_all
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.storage.scratch import materialize

_LINES_EXPR = r"split(text, '\n')"
_CHARS_PER_WORD = 4
_DOCUMENT_KEY = struct_of(doc_id="doc_id", text_hash="xxhash64(text)")


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove repeated runs from `text`. A document whose lines are all removed is kept with empty text."""
    cleaned = _with_cleaned_text(docs, min_lines, min_chars)
    return cleaned.select(
        F.col("row").withField("text", F.col("kept_text")).alias("row")
    ).select("row.*")


def build_repeated_run_report(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Return each row's `doc_id`, cleaned `text`, original line count `n_lines` and 0-based `removed_lines`."""
    n_lines_expr = "IF(lines IS NULL, 0, size(lines))"
    columns = exprs(
        doc_id="row.doc_id",
        text="kept_text",
        n_lines=n_lines_expr,
        removed_lines="coalesce(removed, array())",
    )
    return _with_cleaned_text(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(columns)


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Return the runs (`document`, `first_line`, `last_line`) that duplicate an earlier run. They may overlap."""
    fingerprints = materialize(
        _select_fingerprints(docs, min_lines, min_chars), "line-fingerprints"
    )
    candidates = with_group_aggregates(
        fingerprints,
        "fingerprint",
        "document, position",
        "positions > 1",
        positions="count(*)",
    )
    runs = materialize(_extend_to_runs(candidates, min_lines, min_chars), "line-runs")
    start_expr = "struct(document, first_line)"
    duplicates = with_group_aggregates(
        runs,
        "reading",
        start_expr,
        "copies > 1",
        copies="count(*)",
        earliest=f"min({start_expr})",
    )
    return duplicates.where(f"{start_expr} > earliest").select(
        "document", "first_line", "last_line"
    )


def _is_run(lines_expr: str, min_lines: int, min_chars: int) -> str:
    return f"(size({lines_expr}) = {min_lines} OR aggregate({lines_expr}, 0L, (n, line) -> n + line.chars) >= {min_chars})"


def _select_fingerprints(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Select fingerprint lines, each with the context its runs can span (`around`) and its index there (`at`)."""
    trimmed = rf"transform({_LINES_EXPR}, line -> btrim(line, ' \t\r'))"
    # Only lines shorter than `min_chars` need a word count.
    word_count = rf"IF(line = '' OR substring(line, {min_chars}, 1) <> '', 0, size(split(line, '[ \t]+')))"
    char_count = f"greatest(length(line), {_CHARS_PER_WORD} * {word_count})"
    struct_expr = struct_of(hash="xxhash64(line)", chars=char_count, line_no="line_no")
    lines_expr = f"filter(transform({trimmed}, (line, line_no) -> {struct_expr}), line -> line.chars > 0)"
    hashed = with_columns_evaluated_once(
        docs.select("doc_id", "text"), document=_DOCUMENT_KEY, lines=lines_expr
    ).select("document", "lines")

    # Positions are 1-based. Hash ties go to the rightmost line, so adjacent windows select the same one.
    slices = (f"slice(lines, i + 1, {length})" for length in range(1, min_lines + 1))
    window = (
        "CASE "
        + " ".join(f"WHEN {_is_run(s, min_lines, min_chars)} THEN {s}" for s in slices)
        + " END"
    )
    sort_keys = f"transform({window}, (line, j) -> {struct_of(hash='line.hash', leftwards='-(i + j + 1)')})"
    selected_positions = f"array_distinct(array_compact(transform(lines, (unused, i) -> -array_min({sort_keys}).leftwards)))"
    context_idx = f"least(position, {min_lines})"
    struct_expr = struct_of(
        fingerprint="element_at(lines, position).hash",
        position="position",
        at=context_idx,
        around=f"slice(lines, position - {context_idx} + 1, {context_idx} + {min_lines - 1})",
    )
    return hashed.selectExpr(
        "document",
        f"inline(transform({selected_positions}, position -> {struct_expr}))",
    )


def _extend_to_runs(positions: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Expand each position into its runs of up to `min_lines` lines, keyed by fingerprint and hash (`reading`)."""
    offset_pairs = ", ".join(
        f"{up}, {down}" for up in range(min_lines) for down in range(min_lines - up)
    )
    expanded = positions.selectExpr(
        "*", f"stack({min_lines * (min_lines + 1) // 2}, {offset_pairs}) AS (up, down)"
    )
    in_bounds = expanded.where("up < at AND at + down <= size(around)")
    runs = with_columns_evaluated_once(
        in_bounds, run="slice(around, at - up, up + down + 1)"
    )
    return runs.where(_is_run("run", min_lines, min_chars)).select(
        exprs(
            "document",
            first_line="run[0].line_no",
            last_line="element_at(run, -1).line_no",
            reading=struct_of(fingerprint="fingerprint", lines="xxhash64(run.hash)"),
        )
    )


def _with_cleaned_text(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Add `lines`, `removed` and `kept_text`, nesting the input columns in a `row` struct to avoid name collisions."""
    # The collected array is bounded by a single document's line count.
    removed_lines_expr = "sort_array(array_distinct(flatten(collect_set(sequence(first_line, last_line)))))"
    removals = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy("document")
        .agg(*exprs(removed=removed_lines_expr))
    )
    removals = materialize(removals, "line-cuts")
    is_candidate = build_bloom_filter(removals.select("document.doc_id"))
    columns = exprs(row="struct(*)", document=_DOCUMENT_KEY)
    # Force a sort-merge join: the planner would broadcast `removals` based on file size, a tenth of its actual size.
    candidates = (
        docs.where(is_candidate)
        .select(columns)
        .join(removals.hint("merge"), "document", "left")
    )
    all_docs = union_all([candidates, docs.where(~is_candidate).select(columns)])
    with_lines = with_columns_evaluated_once(
        all_docs, lines=_LINES_EXPR.replace("text", "row.text")
    )
    cleaned_text_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')"
    return with_lines.withColumn(
        "kept_text", F.expr(f"IF(removed IS NULL, row.text, {cleaned_text_expr})")
    )
