"""Score document toxicity with multiple-instance learning and flag the toxic sentences.

Labels are document-level. A logistic model scores each sentence from its features ("cues": words and their stems), and
a document is toxic if any sentence is: its score is the noisy-or, 1 - prod(1 - p). Fitting that score to the labels
attributes toxicity to individual sentences and their features.

A sentence ends at a line break, or at `.`, `!` or `?` followed by whitespace. Null or empty text has no sentences and
scores 0. Each row is scored independently, from its text alone. Without toxic examples, all scores are near 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.arrays import (
    MB,
    lists,
    offsets_to_segment_ids,
    map_text_shards,
    to_bytes_and_offsets,
    run_starts,
    chunk_ranges,
    to_struct_array,
    segment_sums,
)
from stallbook.llm.samples import sample_by_label
from stallbook.llm.words import Words, hash_ranges
from stallbook.operators.latest import scalar_aggregate

_STEM_BYTES = range(4, 10)
_NO_FEATURE = 0
# Below this log-likelihood ratio, a feature's association with toxic text may be due to chance.
_MIN_EVIDENCE = 6
_SHARD_BYTES = 4 * MB
_PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: log-odds are `bias` plus feature `weights`. `cues` holds sorted 64-bit hashes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, `score` and flagged `sentences`, with `start` and `end` character offsets.

        A sentence is flagged if it reaches `sentence_threshold`, or scores highest in a document that does.
        """
        prediction = map_text_shards(
            partial(self._score, sentence_threshold), _PREDICTION_SCHEMA, _SHARD_BYTES
        )
        return docs.select("doc_id", prediction.alias("scored")).select(
            "doc_id", "scored.*"
        )

    def _score(self, threshold: float, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        sentence_bounds, text_bounds = _split_sentences(words)
        sentence_idx, feature_idx = _match_features(words, sentence_bounds, self.cues)
        hazards = np.logaddexp(
            0,
            self.bias
            + np.bincount(
                sentence_idx, self.weights[feature_idx], len(sentence_bounds) - 1
            ),
        )
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-segment_sums(hazards, text_bounds))

        doc_idx = offsets_to_segment_ids(text_bounds)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        flagged = np.flatnonzero(
            (doc_scores[doc_idx] >= threshold)
            & (sentence_scores >= np.minimum(threshold, max_scores[doc_idx]))
        )
        sentences = to_struct_array(
            start=words.character_offsets(
                words.starts[sentence_bounds[flagged]], doc_idx[flagged]
            ),
            end=words.character_offsets(
                words.ends[sentence_bounds[flagged + 1] - 1], doc_idx[flagged]
            ),
            score=sentence_scores[flagged],
        )
        return to_struct_array(
            score=doc_scores, sentences=lists(sentences, doc_idx[flagged], len(texts))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_bytes: int = 96 * MB,
    max_features: int = 4000,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`: 1 for toxic, 0 for clean; other values are ignored).

    Trains on a sample of at most `max_rows` documents and `max_bytes` of text. Spark selects and locates the top
    `max_features` features associated with toxic text; only their positions are collected for gradient descent.
    """
    sample = sample_by_label(docs, labels.where("label IN (0, 1)"), max_rows, max_bytes)
    features = _select_features(sample, max_features)
    bag_schema = "doc_id long, label int, population long, sentences long, hits array<struct<sentence: long, cue: long>>"
    typed_sample = sample.select(
        exprs("population", "text", doc_id="bigint(doc_id)", label="int(label)")
    )
    bags = (
        typed_sample.mapInArrow(partial(_build_bags, features), bag_schema)
        .where("sentences > 0")
        .toArrow()
        .sort_by("doc_id")
    )
    weights, bias = _fit_noisy_or(bags, len(features))
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _split_sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, and text boundaries as sentence offsets."""
    data = words.data
    delimiters = np.flatnonzero(
        (data == ord("."))
        | (data == ord("!"))
        | (data == ord("?"))
        | (data == ord("\n"))
    )
    ends = delimiters[
        (data[delimiters] == ord("\n"))
        | (data.take(delimiters + 1, mode="clip") <= ord(" "))
    ]
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[np.searchsorted(words.starts, ends)] = is_boundary[words.bounds] = True
    sentence_bounds = np.flatnonzero(is_boundary)
    return sentence_bounds, np.searchsorted(sentence_bounds, words.bounds)


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return each word's term id and a row of feature hashes per distinct term."""
    encoded = words.spellings().dictionary_encode()
    raw, offsets = to_bytes_and_offsets(encoded.dictionary)
    data = np.frombuffer(raw, np.uint8)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    features = np.full((len(starts), 1 + len(_STEM_BYTES)), _NO_FEATURE, np.uint64)
    features[:, 0] = hash_ranges(data, starts, lengths)
    for column, stem_length in enumerate(_STEM_BYTES, start=1):
        eligible = np.flatnonzero(lengths >= stem_length)
        features[eligible, column] = ~hash_ranges(
            data, starts[eligible], np.full(len(eligible), stem_length)
        )
    return encoded.indices.to_numpy(), features.view(np.int64)


def _match_features(
    words: Words, sentence_bounds: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence and feature indices of matches against `known`, deduplicated and sorted by sentence."""
    term_ids, features = _hash_features(words)
    feature_idx_by_term = (
        pc.index_in(features.ravel(), pa.array(known, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )
    matched_words = np.flatnonzero((feature_idx_by_term >= 0).any(axis=1)[term_ids])
    sentence_idx = np.searchsorted(sentence_bounds, matched_words, "right") - 1
    feature_idx = feature_idx_by_term[term_ids[matched_words]]
    return np.divmod(
        np.unique((sentence_idx[:, None] << 32 | feature_idx)[feature_idx >= 0]), 2**32
    )


def _iter_tokenized_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for start, stop in chunk_ranges(pc.binary_length(batch["text"]), _SHARD_BYTES):
            yield batch[start:stop], Words.of(batch["text"][start:stop])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features by label. A word counts once per document, so one repetitive text cannot skew the selection."""
    for rows, words in _iter_tokenized_shards(batches):
        term_ids, features = _hash_features(words)
        doc_term_keys = np.sort(words.owners() << 32 | term_ids)
        doc_idx, doc_terms = np.divmod(doc_term_keys[run_starts(doc_term_keys)], 2**32)
        is_toxic = rows["label"].to_numpy()[doc_idx] == 1
        terms_by_label = {"toxic": doc_terms[is_toxic], "clean": doc_terms[~is_toxic]}
        counts = {
            label: np.bincount(terms, minlength=len(features)).repeat(features.shape[1])
            for label, terms in terms_by_label.items()
        }
        yield pa.record_batch({"cue": features.ravel(), **counts}).filter(
            features.ravel() != _NO_FEATURE
        )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features by log-likelihood ratio among those at least three times as frequent in toxic text."""
    counts = sample.select("label", "text").mapInArrow(
        _count_features, "cue long, toxic long, clean long"
    )
    totals = counts.groupBy("cue").agg(
        *exprs(toxic="sum(toxic)", clean="sum(clean) + 0.5D")
    )
    toxic_share = scalar_aggregate(
        sample, "(sum(label * octet_length(text)) + 1) / (sum(octet_length(text)) + 2)"
    )
    candidates = totals.withColumn("share", toxic_share).where(
        "toxic > 1 AND toxic / share >= 3 * clean / (1 - share)"
    )
    llr_expr = "toxic * ln(toxic / (toxic + clean) / share) + clean * ln(clean / (toxic + clean) / (1 - share))"
    selected = (
        candidates.where(f"{llr_expr} >= {_MIN_EVIDENCE}")
        .orderBy(*exprs(f"-({llr_expr})", "cue"))
        .limit(max_features)
    )
    return np.sort(selected.toArrow()["cue"].to_numpy())


def _build_bags(
    known: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each document as a bag: its sentence count and the `known` features matched in each sentence."""
    for rows, words in _iter_tokenized_shards(batches):
        sentence_bounds, text_bounds = _split_sentences(words)
        sentence_idx, feature_idx = _match_features(words, sentence_bounds, known)
        doc_idx = offsets_to_segment_ids(text_bounds)[sentence_idx]
        hits = to_struct_array(
            sentence=sentence_idx - text_bounds[doc_idx], cue=feature_idx
        )
        bag_columns = {
            "sentences": np.diff(text_bounds),
            "hits": lists(hits, doc_idx, len(rows)),
        }
        yield pa.record_batch(
            {name: rows[name] for name in ("doc_id", "label", "population")}
            | bag_columns
        )


def _fit_noisy_or(
    bags: pa.Table, num_features: int, steps: int = 400, penalty: float = 0.03
) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the document labels using Adam, with regularised, non-negative weights."""
    labels = bags["label"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    # The sample is class-balanced, so reweight it to the population's label distribution.
    sample_weights = (
        bags["population"].to_numpy() / np.bincount(labels, minlength=2)[labels]
    )
    sample_weights *= len(labels) / max(sample_weights.sum(), 1)
    hits = bags["hits"].combine_chunks()
    hit_docs = hits.value_parent_indices().to_numpy()
    hit_sentences, hit_features = (
        hits.flatten().field(name).to_numpy() for name in ("sentence", "cue")
    )
    # A sentence without features has the bias as its logit, so only the count of such sentences matters.
    sentence_keys, sentence_idx = np.unique(
        hit_docs << 32 | hit_sentences, return_inverse=True
    )
    doc_idx = sentence_keys >> 32
    unmatched_counts = sentence_counts - np.bincount(doc_idx, minlength=len(labels))

    parameters = np.append(np.zeros(num_features), -np.log(sentence_counts.sum() + 1e6))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, steps + 1):
        weights, bias = parameters[:-1], parameters[-1]
        sentence_hazards = np.logaddexp(
            0,
            bias + np.bincount(sentence_idx, weights[hit_features], len(sentence_keys)),
        )
        doc_hazards = np.bincount(
            doc_idx, sentence_hazards, len(labels)
        ) + unmatched_counts * np.logaddexp(0, bias)
        grad_hazard = sample_weights * np.where(
            labels == 1, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        grad_logit = grad_hazard[doc_idx] * -np.expm1(-sentence_hazards)
        grad_bias = grad_logit.sum() + grad_hazard @ unmatched_counts * -np.expm1(
            -np.logaddexp(0, bias)
        )
        gradient = np.append(
            np.bincount(hit_features, grad_logit[sentence_idx], num_features)
            + penalty * (1 + weights),
            grad_bias,
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
