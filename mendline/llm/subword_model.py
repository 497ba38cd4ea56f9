"""A text classifier that averages character n-gram embeddings over the text and applies a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification", and Bojanowski et al., "Enriching Word
Vectors with Subword Information", 2017. An out-of-vocabulary word, such as a misspelling, still shares most of its
n-grams with words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mendline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    ranges,
    offsets_to_row_indices,
    row_sums,
    unpack_binary,
)
from mendline.llm.optimizers import Adam
from mendline.llm.words import SPACE, to_code_points, find_words, compute_ngram_hashes

NGRAM_SIZES = np.array([3, 4, 5, 6])
BUCKET_BITS = 22
# Pad every bag with this many zero vectors, so that one spurious n-gram can't dominate the score of a short text.
PADDING = 1024
_ALNUM_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SubwordBags:
    """Texts as bags of hashed n-grams, dictionary-encoded so that each distinct word is split into n-grams only once.

    Each text is a row of word ids in ``words``, and each word id refers to a row of n-gram buckets in ``subwords``.
    """

    words: np.ndarray
    text_bounds: np.ndarray
    subwords: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build bags from lowercased words, split on non-alphanumeric ASCII and wrapped in boundary markers."""
        data, text_offsets = unpack_binary(pc.utf8_lower(texts))
        words = find_words(_ALNUM_BYTE_TABLE[data], text_offsets)
        encoded = words.strings().dictionary_encode()

        characters, offsets = to_code_points(
            pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
        )
        characters = mix64(characters.astype(np.uint64))
        buckets = np.zeros((len(characters), len(NGRAM_SIZES)), np.int32)
        for column, size in enumerate(NGRAM_SIZES.tolist()):
            hashes = compute_ngram_hashes(characters, size)
            buckets[: len(hashes), column] = hashes >> (64 - BUCKET_BITS)
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(characters)
        )
        ngrams_per_word = np.maximum(
            np.diff(offsets)[:, None] - NGRAM_SIZES + 1, 0
        ).sum(axis=1)
        return cls(
            encoded.indices.to_numpy(),
            words.bounds,
            buckets[remaining_chars[:, None] >= NGRAM_SIZES],
            lengths_to_offsets(ngrams_per_word),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield the subwords of each text's distinct words."""
        lengths = np.diff(self.word_bounds)
        for start, end in pairwise(self.text_bounds):
            word_ids = pc.unique(pa.array(self.words[start:end])).to_numpy()
            yield self.subwords[ranges(self.word_bounds[word_ids], lengths[word_ids])]

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text, including padding."""
        return (
            row_sums(np.diff(self.word_bounds)[self.words], self.text_bounds) + PADDING
        )

    def means(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``subword_values`` over each text's subwords."""
        word_sums = row_sums(subword_values[self.subwords], self.word_bounds)
        return row_sums(word_sums[self.words], self.text_bounds) / self.sizes()

    def shares(self, vocabulary: np.ndarray) -> TermFrequencyMatrix:
        """Return each text's relative term frequencies for the subwords in the sorted ``vocabulary``."""
        in_vocabulary = np.isin(self.subwords, vocabulary, kind="table")
        term_ids = np.searchsorted(vocabulary, self.subwords[in_vocabulary])
        word_offsets = lengths_to_offsets(in_vocabulary)[self.word_bounds]
        lengths = np.diff(word_offsets)[self.words]
        text_indices = np.repeat(offsets_to_row_indices(self.text_bounds), lengths)
        pairs, counts = np.unique(
            text_indices << 32 | term_ids[ranges(word_offsets[self.words], lengths)],
            return_counts=True,
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(self.text_bounds)))
        return TermFrequencyMatrix(
            pairs.astype(np.int32), counts / self.sizes()[pairs >> 32], offsets
        )


@dataclass(frozen=True)
class TermFrequencyMatrix:
    """A sparse document-term matrix. Multiplying it by the embeddings gives each text's mean embedding."""

    entries: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def with_diluted(
        self, row_indices: np.ndarray, scale: float
    ) -> TermFrequencyMatrix:
        """Append scaled copies of the given rows, as if padded with neutral words to ``1 / scale`` times the length."""
        lengths = np.diff(self.bounds)
        copy_indices = ranges(self.bounds[row_indices], lengths[row_indices])
        return TermFrequencyMatrix(
            np.append(self.entries, self.entries[copy_indices]),
            np.append(self.values, scale * self.values[copy_indices]),
            lengths_to_offsets(np.append(lengths, lengths[row_indices])),
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with one embedding per ``vocabulary`` bucket. Other subwords map to the zero vector."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1. The model is linear, so embeddings are projected before averaging."""
        bucket_log_odds = np.zeros(1 << BUCKET_BITS)
        bucket_log_odds[self.vocabulary] = self._log_odds_by_entry()
        return self._softmax(SubwordBags.of(texts).means(bucket_log_odds))

    def _log_odds_by_entry(self) -> np.ndarray:
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def _softmax(self, mean_log_odds: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_log_odds))

    @classmethod
    def train(
        cls,
        vocabulary: np.ndarray,
        term_frequencies: TermFrequencyMatrix,
        labels: np.ndarray,
        dimensions: int = 8,
        steps: int = 200,
        learning_rate: float = 1.0,
        penalty: float = 1e-6,
        dilution: float = 0.5,
    ) -> SubwordClassifier:
        """Fit the embeddings and the softmax layer jointly, using full-batch Adam on the cross-entropy loss.

        A group lasso penalty on the embedding norms drives uninformative embeddings to zero. The training set is
        augmented with one empty negative example, so that the model defaults to class 0 without evidence, and with
        a copy of each positive example scaled by ``dilution``, so that a few predictive words count in long texts too.
        """
        weights = np.random.default_rng(0).normal(size=(dimensions, 2))
        model = cls(
            vocabulary, np.zeros((len(vocabulary), dimensions)), weights, np.zeros(2)
        )
        positive_rows = np.flatnonzero(labels)
        term_frequencies = term_frequencies.with_diluted(positive_rows, dilution)
        labels = np.r_[labels, labels[positive_rows], 0]
        offsets = np.append(term_frequencies.bounds, term_frequencies.bounds[-1])
        text_indices = offsets_to_row_indices(offsets)
        optimizer = Adam(
            [model.embeddings, model.weights, model.bias], learning_rate, steps
        )
        for _ in range(steps):
            mean_log_odds = row_sums(
                term_frequencies.values
                * model._log_odds_by_entry()[term_frequencies.entries],
                offsets,
            )
            errors = (model._softmax(mean_log_odds) - labels) / len(labels)
            term_gradients = np.outer(
                np.bincount(
                    term_frequencies.entries,
                    term_frequencies.values * errors[text_indices],
                    len(vocabulary),
                ),
                [-1, 1],
            )
            norms = np.linalg.norm(model.embeddings, axis=1, keepdims=True) + 1e-9
            optimizer.step(
                term_gradients @ model.weights.T + penalty * model.embeddings / norms,
                model.embeddings.T @ term_gradients + penalty * model.weights,
                errors.sum() * np.array([-1, 1]),
            )
        return model
