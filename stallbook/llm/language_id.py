"""Word-level language identification with a linear-chain conditional random field (CRF), supporting code-switching.

A word's features are its prefixes, suffixes, n-grams and lexicon entry. Labels are document-level only, so training
splices document segments into synthetic code-switched sequences, from which the transitions are learned along with
the feature weights. Inference processes the full text as consecutive sequences and predicts the language with the
largest expected share of words.

Words are runs of letters. Text that is null or has no letters is labelled `und` with score 0, as is all text if
there was no training data. Each row is labelled independently. Ties go to the first language in name order.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.llm.arrays import (
    MB,
    lengths_to_offsets,
    lists,
    offsets_to_segment_ids,
    map_text_shards,
    ranges,
    to_bytes_and_offsets,
    iter_shards,
    to_struct_array,
)
from stallbook.llm.crf import forward_backward
from stallbook.llm.samples import sample_by_label
from stallbook.llm.words import HASH_MULTIPLIER, Words, build_byte_classes

UNDETERMINED = "und"

_LETTERS = build_byte_classes(rb"[A-Za-z\x80-\xff]")
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (1, 2, 3, 4)
_BUCKET_BITS = 16
_CHAIN_WORDS = 128
_LEXICON_MIN_COUNT = 5
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent training words. Each entry encodes a word's most likely language and a confidence bin."""

    words: pa.Array
    entries: np.ndarray

    @classmethod
    def from_counts(cls, vocab: pa.Array, counts: np.ndarray) -> "Lexicon":
        """Build a lexicon from `counts`, which has one row per word in `vocab` and one column per language."""
        frequent_ids = np.flatnonzero(counts.sum(axis=1) >= _LEXICON_MIN_COUNT)
        freqs = counts[frequent_ids] / np.maximum(counts.sum(axis=0), 1)
        confidence_bins = np.searchsorted(
            [0.6, 0.8, 0.95], freqs.max(axis=1) / freqs.sum(axis=1)
        )
        return cls(
            vocab.take(frequent_ids), 1 + 4 * freqs.argmax(axis=1) + confidence_bins
        )

    def look_up(self, vocab: pa.Array) -> np.ndarray:
        """Return the entry for each word in `vocab`, or 0 if it is not in the lexicon."""
        return np.append(self.entries, 0)[
            pc.index_in(vocab, self.words).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier. `weights` has one row per language and one column per feature hash bucket."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, predicted `lang`, `score` (its share of the words) and single-language `spans`.

        A span's `start` and `end` are character offsets.
        """
        prediction = map_text_shards(
            self._label, _PREDICTION_SCHEMA, 16 * MB // max(4, len(self.languages))
        )
        return (
            _select_valid_utf8(docs)
            .select("doc_id", prediction.alias("labelled"))
            .select("doc_id", "labelled.*")
        )

    def train(
        self, vocab: pa.Array, word_ids: np.ndarray, labels: np.ndarray, steps: int
    ) -> None:
        """Maximize conditional log-likelihood with AdaGrad. The gradient is observed minus expected feature counts."""
        rng = np.random.default_rng(0)
        identity = np.eye(len(self.languages))
        weight_grad_sq_sum = np.ones_like(self.weights)
        transition_grad_sq_sum = np.ones_like(self.transitions)
        for _ in range(steps):
            positions = _sample_training_chains(rng, len(labels))
            unique_ids, inverse = np.unique(word_ids[positions], return_inverse=True)
            vocab_indices, buckets = self._features(vocab.take(unique_ids))
            scores = self._scores(vocab_indices, buckets, len(unique_ids))[
                :, inverse
            ].swapaxes(0, 1)
            marginals, expected_transitions = forward_backward(
                scores, np.full(positions.shape[1], len(positions)), self.transitions
            )

            targets = identity[labels[positions]]
            residuals = (targets.swapaxes(1, 2) - marginals).swapaxes(0, 1)
            vocab_grads = (
                np.bincount(inverse.ravel(), residual.ravel()) for residual in residuals
            )
            weight_grad = np.stack(
                [
                    np.bincount(buckets, grad[vocab_indices], 2**_BUCKET_BITS)
                    for grad in vocab_grads
                ]
            )
            transition_grad = (
                np.tensordot(targets[:-1], targets[1:], axes=([0, 1], [0, 1]))
                - expected_transitions
            )
            weight_grad_sq_sum += weight_grad**2
            transition_grad_sq_sum += transition_grad**2
            self.weights[:] += 0.1 * weight_grad / np.sqrt(weight_grad_sq_sum)
            self.transitions[:] += (
                0.5 * transition_grad / np.sqrt(transition_grad_sq_sum)
            )

    def _features(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract the features of every word in `vocab`, returning each feature's word index and hash bucket."""
        raw, offsets = to_bytes_and_offsets(vocab)
        uint32_windows = np.ndarray(len(raw), "<u4", raw + bytes(4), strides=1).astype(
            np.int64
        )
        starts = offsets[:-1]
        ends = offsets[1:]
        vocab_indices = np.arange(len(vocab))
        byte_to_word = offsets_to_segment_ids(offsets)
        bytes_left = ends[byte_to_word] - np.arange(len(raw))
        features = [(vocab_indices, self.lexicon.look_up(vocab))]
        for size in _NGRAM_BYTES:
            features.append(
                (
                    byte_to_word[bytes_left >= size],
                    uint32_windows[bytes_left >= size] & (256**size - 1),
                )
            )
        for size in _AFFIX_BYTES:
            length = np.minimum(ends - starts, size)
            features += [
                (vocab_indices, uint32_windows[affix_starts] & ((1 << 8 * length) - 1))
                for affix_starts in (starts, ends - length)
            ]
        feature_keys = np.concatenate(
            [
                values + (kind << 32)
                for kind, (_, values) in enumerate(features, start=1)
            ]
        )
        buckets = (feature_keys.view(np.uint64) * HASH_MULTIPLIER) >> np.uint64(
            64 - _BUCKET_BITS
        )
        return np.concatenate([indices for indices, _ in features]), buckets.view(
            np.int64
        )

    def _scores(
        self, vocab_indices: np.ndarray, buckets: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(vocab_indices, row[buckets], vocab_size)
                for row in self.weights
            ]
        ).astype(np.float32)

    def _label(self, texts: pa.Array) -> pa.Array:
        words, word_ids, vocab = _extract_letter_words(texts)
        counts = words.counts()
        doc_indices = words.owners()
        lang_names = pa.array([*self.languages, UNDETERMINED])
        marginals = self._word_beliefs(
            self._scores(*self._features(vocab), len(vocab)), word_ids, words
        )
        lang_shares = np.stack(
            [np.bincount(doc_indices, row, len(texts)) for row in marginals]
        ) / np.maximum(counts, 1)
        is_known = (counts > 0) & (self.languages != [UNDETERMINED])

        word_langs = marginals.argmax(axis=0)
        is_span_start = np.ones(len(words), bool)
        is_span_start[1:] = (word_langs[1:] != word_langs[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        spans = to_struct_array(
            start=words.character_offsets(
                words.starts[is_span_start], doc_indices[is_span_start]
            ),
            end=words.character_offsets(
                words.ends[np.roll(is_span_start, -1)], doc_indices[is_span_start]
            ),
            lang=lang_names.take(word_langs[is_span_start]),
        )
        return to_struct_array(
            lang=lang_names.take(
                np.where(is_known, lang_shares.argmax(axis=0), len(self.languages))
            ),
            score=np.minimum(lang_shares.max(axis=0), 1).round(6) * is_known,
            spans=lists(spans, doc_indices[is_span_start], len(texts)),
        )

    def _word_beliefs(
        self, scores: np.ndarray, word_ids: np.ndarray, words: Words
    ) -> np.ndarray:
        """Return the marginal probability of each language (rows) per word. Long texts are split into even chains."""
        counts = words.counts()
        n_chains = -(-counts // _CHAIN_WORDS)
        doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_chains))
        chain_indices = ranges(0, n_chains)
        starts = (
            words.bounds[doc_indices]
            + counts[doc_indices] * chain_indices // n_chains[doc_indices]
        )
        lengths = np.diff(starts, append=len(words))
        steps = np.arange(_CHAIN_WORDS)
        padded_ids = word_ids.take(steps[:, None] + starts, mode="clip")
        marginals, _ = forward_backward(
            np.stack([row[padded_ids] for row in scores], axis=1),
            lengths,
            self.transitions,
        )
        is_word = steps < lengths[:, None]
        return np.stack(
            [marginals[:, lang_idx].T[is_word] for lang_idx in range(len(scores))]
        )


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 12 * MB,
    steps: int = 150,
) -> LanguageModel:
    """Train a model from `labels` (`doc_id`, `label`) on a sample capped at `max_rows` documents and `max_bytes`."""
    sample = sample_by_label(
        _select_valid_utf8(docs), labels, max_rows, max_bytes
    ).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "text")]
    )
    tokenized_shards = [
        _extract_letter_words(shard)
        for shard in iter_shards(sample["text"].combine_chunks())
    ]
    if not any(len(words) for words, _, _ in tokenized_shards):
        empty_lexicon = Lexicon(pa.array([], pa.large_string()), np.zeros(0, int))
        return LanguageModel(
            [UNDETERMINED],
            empty_lexicon,
            np.zeros((1, 2**_BUCKET_BITS)),
            np.zeros((1, 1)),
        )

    languages, doc_labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    word_labels = np.repeat(
        doc_labels, np.concatenate([words.counts() for words, _, _ in tokenized_shards])
    )
    encoded = pa.concat_arrays(
        [shard_vocab.take(ids) for _, ids, shard_vocab in tokenized_shards]
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary
    counts = np.zeros((len(vocab), len(languages)), np.int32)
    np.add.at(counts, (word_ids, word_labels), 1)

    weights = np.zeros((len(languages), 2**_BUCKET_BITS))
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        languages.tolist(), Lexicon.from_counts(vocab, counts), weights, transitions
    )
    model.train(vocab, word_ids, word_labels, steps)
    return model


def _select_valid_utf8(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id", "make_valid_utf8(text) AS text")


def _extract_letter_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the words that contain a Unicode letter, their vocabulary ids, and the lowercased vocabulary."""
    words = Words.of(texts, _LETTERS)
    encoded = words.spellings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    valid_indices = np.flatnonzero(
        np.array(pc.match_substring_regex(vocab, r"\pL"), bool)[word_ids]
    )
    valid_words = replace(
        words,
        starts=words.starts[valid_indices],
        ends=words.ends[valid_indices],
        bounds=valid_indices.searchsorted(words.bounds),
    )
    return valid_words, word_ids[valid_indices], vocab


def _sample_training_chains(
    rng: np.random.Generator, n_words: int, steps: int = 64, n_chains: int = 128
) -> np.ndarray:
    """Sample training word positions, one column per chain, jumping to a random offset about every 32 words."""
    segment_ids = np.cumsum(rng.random(steps * n_chains) < 1 / 32)
    segment_offsets = rng.integers(n_words, size=segment_ids[-1] + 1)
    return (
        ((segment_offsets[segment_ids] + np.arange(steps * n_chains)) % n_words)
        .reshape(n_chains, steps)
        .T
    )
