"""Tests that winnowing finds the same repeated line runs as a brute-force reference."""

import random

import pytest

from stallbook.llm import line_dedup, queries
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, read_sample_rows, with_clashing_columns


def reference_line_dedup(docs, min_lines=3, min_chars=200):
    seen = set()
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), set()
        nonblank_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(nonblank_lines)):
            for stop in range(
                start + 1, min(start + min_lines, len(nonblank_lines)) + 1
            ):
                line_numbers, run = zip(*nonblank_lines[start:stop])
                effective_chars = sum(
                    max(len(line), 4 * len(line.split())) for line in run
                )
                if run in seen and (
                    len(run) == min_lines or effective_chars >= min_chars
                ):
                    removed |= set(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(lines), sorted(removed)


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_matches_reference_with_few_distinct_lines(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", " a\r", "b", "c", "d", "é" * 12, "f" * 19, "g" * 20]
    docs = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(150)
    ]
    report_df = line_dedup.build_repeated_run_report(
        make_documents_df(spark, docs), min_lines, min_chars=20
    )
    assert collect_sorted_tuples(report_df) == list(
        reference_line_dedup(docs, min_lines, 20)
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    run = "one\ntwo\nthree"
    rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, f"own\n{run}"),
        (3, f"own\n{run}"),
        (4, run),
        (5, "one\ntwo"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows),
        "row",
        "document",
        "lines",
        "removed",
        "kept_text",
    )
    cleaned_df = line_dedup.remove_repeated_runs(docs)
    expected = [
        (None, run),
        (1, None),
        (2, ""),
        (3, "own"),
        (3, "own"),
        (4, ""),
        (5, "one\ntwo"),
    ]
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_tuples(cleaned_df) == [
        (*row, *docs.columns[2:]) for row in expected
    ]
    assert line_dedup.remove_repeated_runs(docs.limit(0)).count() == 0


def test_short_word_runs_require_fifty_words_for_removal(spark):
    one_line = "a " * 49 + "a"
    two_lines = "b " * 24 + "b\n" + "c " * 24 + "c"
    below_threshold = "d  " * 48 + "d"
    passages = [one_line, two_lines, below_threshold]
    cleaned_df = line_dedup.remove_repeated_runs(
        make_documents_df(spark, enumerate(passages * 2))
    )
    assert collect_sorted_tuples(cleaned_df) == list(
        enumerate([*passages, "", "", below_threshold])
    )


def test_removes_repeated_runs_within_long_document(spark):
    half = "\n".join(map(str, range(30_000)))
    assert collect_sorted_tuples(
        line_dedup.remove_repeated_runs(
            make_documents_df(spark, [(1, f"{half}\n{half}")])
        )
    ) == [(1, half)]


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    report_df = queries.deduplicated_lines(spark, sample_dir)
    assert collect_sorted_tuples(report_df) == list(
        reference_line_dedup(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
