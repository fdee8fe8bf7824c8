"""Tests for the toxicity, language and quality models. The texts and insults are synthetic."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from stallbook.llm import queries, resampling
from stallbook.llm.crf import forward_backward
from stallbook.llm.language_id import fit_languages
from stallbook.llm.samples import sample_by_label
from stallbook.llm.toxicity import fit_toxicity
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdefghij", "bb": "fghijklmno", "cc": "абвгдежзик"}


def random_sentences(seed, count):
    return [" ".join(random_words(1000 * seed + n, 8)) for n in range(count)]


def test_stratified_sample_respects_limits_and_includes_rare_label(spark):
    docs = make_documents_df(
        spark, [(n, "x" * 10) for n in range(2000)] + [(2000, None), (2001, "x" * 5000)]
    )
    rows = [(n, int(n >= 1970)) for n in range(2002)] + [(None, 1), (5, None)]
    labels_df = make_df(spark, rows, doc_id="int64", label="int32")
    assert collect_sorted_tuples(
        sample_by_label(docs, labels_df, 200, 30_000).groupBy("label").count()
    ) == [(0, 168), (1, 30)]
    assert sample_by_label(docs, labels_df, 200, 500).count() == 50


def test_detects_toxic_sentence_from_document_level_labels(spark):
    rows = []
    for n in range(200):
        sentences = random_sentences(n, 10)
        sentences[n % 10] += f" snorvy{'ab'[n % 3 > 0]}" * (n % 4 == 0)
        rows.append((n, ". ".join(sentences)))
    labels_df = make_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(202)] + [(203, None)],
        doc_id="int64",
        label="int32",
    )
    model = fit_toxicity(
        make_documents_df(spark, [*rows, (200, ""), (201, None)]), labels_df
    )

    insult = "Você é um SNORVYZZ"
    toxic_text = ".\n".join(
        ["Olá 東京", *random_sentences(900, 3000), insult, "Até logo"]
    )
    unseen_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, toxic_text),
        (50, toxic_text),
        (None, "harmless"),
    ]
    scored_rows = collect_sorted_tuples(
        model.score(
            with_clashing_columns(
                make_documents_df(spark, unseen_rows), "score", "scored"
            )
        ).sort("doc_id")
    )
    assert [score for doc_id, score, _ in scored_rows if doc_id in (0, 1, 2, 3)] == [
        0,
        0,
        0,
        0,
    ]
    for doc_id, score, toxic_spans in scored_rows:
        assert score > 0.9 if doc_id == 50 else score < 0.1
        assert [toxic_text[span["start"] : span["end"]] for span in toxic_spans] == [
            insult
        ] * (doc_id == 50)
    assert len(scored_rows) == len(unseen_rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_toxicity_score_is_near_zero_without_toxic_examples(spark, labels):
    docs = make_documents_df(spark, [(1, "Some words. More words.")])
    model = fit_toxicity(docs, make_df(spark, labels, doc_id="int64", label="int32"))
    assert (
        0 <= model.score(docs).first().score < 0.01
        and model.score(docs.limit(0)).count() == 0
    )


def test_toxicity_query_separates_held_out_documents(spark, sample_dir):
    labels_by_id = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_tuples(
        queries.toxicity_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert len(rows) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    clean_scores, toxic_scores = (
        [
            score
            for doc_id, held_out, score, _ in rows
            if held_out and labels_by_id.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert (
        np.greater.outer(toxic_scores, clean_scores).mean() > 0.85
        and np.mean(np.array(clean_scores) >= 0.7) < 0.02
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([4, 2, 1])
    marginals, transition_counts = forward_backward(scores, lengths, transitions)
    expected_transition_counts = np.zeros((3, 3))
    for seq_index, length in enumerate(lengths):
        paths, expected_marginals = list(product(range(3), repeat=length)), np.zeros(
            (length, 3)
        )
        path_weights = np.exp(
            [
                scores[range(length), p, seq_index].sum()
                + sum(transitions[t] for t in pairwise(p))
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            expected_marginals[range(length), path] += probability
            for transition in pairwise(path):
                expected_transition_counts[transition] += probability
        assert marginals[:length, :, seq_index] == pytest.approx(expected_marginals)
    assert transition_counts == pytest.approx(expected_transition_counts)


def test_labels_language_spans_in_code_switched_text(spark):
    train_labels = list(enumerate([*ALPHABETS] * 20))
    docs = make_documents_df(
        spark,
        [
            (doc_id, " ".join(random_words(doc_id, 100, ALPHABETS[lang])))
            for doc_id, lang in train_labels
        ],
    )
    model = fit_languages(
        docs, make_df(spark, train_labels, doc_id="int64", label="string"), steps=60
    )
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()

    # "fghij" uses letters shared by two alphabets, so only context can disambiguate its language.
    segments = [
        (lang, "{0} fghij {0}".format(" ".join(random_words(99, 4, ALPHABETS[lang]))))
        for lang in ("aa", "bb")
    ]
    segments.insert(1, ("cc", " ".join(random_words(99, 30, ALPHABETS["cc"])).upper()))
    mixed_text = ", ".join(text for _, text in segments)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 — 🙂"]),
        (50, mixed_text),
        (None, mixed_text),
    ]
    predictions = {
        row.doc_id: row
        for row in model.label(
            with_clashing_columns(make_documents_df(spark, rows), "lang")
        ).collect()
    }
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in predictions[50].spans
    ] == segments
    assert (predictions[50].lang, predictions[50].score) == (
        "cc",
        pytest.approx(30 / 48, abs=0.02),
    )
    assert predictions[None][1:] == predictions[50][1:]
    assert {
        doc_id
        for doc_id, row in predictions.items()
        if (row.lang, row.score, row.spans) == ("und", 0, [])
    } == {0, 1, 2, 3, 8}
    assert all(
        predictions[doc_id].lang in ALPHABETS and 0 < predictions[doc_id].score <= 1
        for doc_id in (4, 5, 6, 7)
    )
    assert model.label(docs.limit(0)).count() == 0


def test_language_is_undetermined_without_examples(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_languages(
        docs, make_df(spark, [(1, None), (2, "aa")], doc_id="int64", label="string")
    )
    assert collect_sorted_tuples(model.label(docs), "lang", "score") == [
        ("und", 0),
        ("und", 0),
    ]


def test_language_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_langs = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_sorted_tuples(
        queries.document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert (
        len(rows) == len(true_langs)
        and np.mean(
            [true_langs[doc_id] == lang for doc_id, held_out, lang in rows if held_out]
        )
        > 0.98
    )


def test_kth_largest_is_exact(spark):
    rng = random.Random(0)
    values = sorted(
        [*(rng.randrange(10**6) for _ in range(3000)), *[777] * 1500, -(2**50), 2**50],
        reverse=True,
    )
    df = make_df(spark, zip([*values, None]), key="int64")
    expected = {0: None, 1: values[0], 1234: values[1233], 4000: 777, 9999: values[-1]}
    assert {k: resampling.kth_largest(df, "key", k) for k in expected} == expected


def test_documents_are_sampled_in_proportion_to_weight(spark):
    raw_df = make_documents_df(spark, [(n, "ab"[n % 2]) for n in range(20_000)])
    target_df = make_documents_df(spark, enumerate("aaab" * 5000))
    resampled_df = resampling.resample(
        raw_df,
        resampling.ImportanceModel.fit(
            target_df, raw_df, bucket_bits=8, smoothing=0.01
        ),
        k=1000,
    )
    (low_log_weight, low_count), (high_log_weight, high_count) = collect_sorted_tuples(
        resampled_df.where("selected").groupBy("log_weight").count()
    )
    # Each text has a unigram and a bigram, both 1.5 or 0.5 times as likely in the target.
    assert (low_log_weight, high_log_weight) == pytest.approx(
        (2 * math.log(0.5), 2 * math.log(1.5)), abs=0.02
    )
    assert low_count + high_count == 1000 and low_count / 1000 == pytest.approx(
        0.1, abs=0.03
    )


def test_resampling_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (20, "twice"), (20, "twice")]
    docs = with_clashing_columns(make_documents_df(spark, rows), "key", "log_weight")
    model = resampling.ImportanceModel.fit(docs.limit(0), docs)
    unselected_df = resampling.resample(docs, model).where("NOT selected")
    assert collect_sorted_tuples(unselected_df, "doc_id", "log_weight") == [
        (n, None) for n in range(3)
    ]
    selected_df = resampling.keep_resampled(docs, model, k=3)
    assert selected_df.columns == docs.columns and selected_df.count() in (3, 4)
    assert collect_sorted_tuples(selected_df, "doc_id") == collect_sorted_tuples(
        resampling.resample(docs, model, k=3).where("selected"), "doc_id"
    )
    assert resampling.keep_resampled(docs.limit(0), model).count() == 0


def test_quality_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_dir
):
    selected_by_id = dict(
        collect_sorted_tuples(
            queries.quality_selection(spark, sample_dir), "doc_id", "selected"
        )
    )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    low_quality_rate, high_quality_rate = (
        np.mean(
            [selected_by_id[doc_id] for doc_id, quality in labels if quality == label]
        )
        for label in (0, 1)
    )
    unlabelled_rate = np.mean(
        [
            is_selected
            for doc_id, is_selected in selected_by_id.items()
            if doc_id not in dict(labels)
        ]
    )
    assert (
        low_quality_rate < 0.05
        and high_quality_rate > 0.99
        and unlabelled_rate == pytest.approx(np.mean([q for _, q in labels]), abs=0.05)
    )
