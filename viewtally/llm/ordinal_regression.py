"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to a probability for each grade:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtally.llm import arrays

FEATURE_BITS = 22

_PREFIX_BYTES = (4, 7)
_SUFFIX_BYTES = 2
# Smoothing term added to each text's word count, so that words in very short texts are not overweighted.
_PRIOR_WORDS = 30
# Pseudo-count of rows added to each feature, distributed like the overall grades.
_PRIOR_ROWS = 10
# IDF cutoff: features that occur in more than about one row in twelve are downweighted.
_FULL_RARITY = 2.5
# Sublinear exponents for term frequency and relevance, so that the largest values do not dominate.
_RATE_POWER = 0.7
_RELEVANCE_POWER = 0.6
# Scale of a feature with relevance 1. The L1 penalty and the learning rate are in these units.
_UNIT_SCALE = 4
_BATCH_ROWS = 32


class Features(NamedTuple):
    """Sparse feature matrix: the entry count of each row, and the column index and value of each entry."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "Features":
        """Extract hashed features for each word, its prefixes, its suffix and whether it repeats the previous word.

        Values are term frequencies normalised by word count, so that a text's length does not determine its grade.
        """
        words, word_counts = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        text_indices = arrays.get_parent_indices(word_counts)
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        normalised = pc.ascii_trim(
            pc.ascii_lower(vocabulary.view(pa.string())), ".,;:!?\"'()"
        ).view(pa.binary())
        prefixes = [pc.binary_slice(normalised, 0, length) for length in _PREFIX_BYTES]
        feature_groups = (
            normalised,
            *prefixes,
            pc.binary_slice(vocabulary, -_SUFFIX_BYTES, 2**31),
        )
        columns = [
            arrays.hash_strings(group, seed) >> 64 - FEATURE_BITS
            for seed, group in enumerate(feature_groups)
        ]
        rows = text_indices << FEATURE_BITS
        repeats = rows[1:][(word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])]
        entries = np.sort(
            np.concatenate(
                [
                    repeats,
                    *(rows | column.view(np.int64)[word_ids] for column in columns),
                ]
            )
        )
        bounds = arrays.find_run_boundaries(entries)
        rows, columns = np.divmod(entries[bounds[:-1]], 2**FEATURE_BITS)
        values = (np.diff(bounds) / (word_counts[rows] + _PRIOR_WORDS)) ** _RATE_POWER
        return cls(
            np.bincount(rows, minlength=len(texts)),
            columns.astype(np.int32),
            values.astype(np.float32),
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings of the FTRL-Proximal optimiser (McMahan et al., KDD 2013), whose L1 penalty keeps weights sparse."""

    learning_rate: float = 20.0
    l1: float = 2.0
    # Learning rates for the thresholds' shared offset and for the gaps between them.
    shift_rate: float = 8.0
    gap_rate: float = 0.5
    min_epochs: int = 6
    min_steps: int = 1000
    # Parameters are averaged over this many steps in the second half of training, so the last batches cannot skew them.
    averaged_steps: int = 40
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending ``grades``, thresholds between adjacent grades, and non-zero weights by column."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        ratings: np.ndarray,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "OrdinalModel":
        """Fit the ratings by maximum likelihood. Fewer than two distinct grades give a model with no weights."""
        grades, labels = np.unique(ratings, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
        optimiser = _FtrlOptimiser(labels, settings)
        scales = _compute_feature_relevance(features, labels)
        offsets = arrays.lengths_to_offsets(features.counts)
        batches = _batches(len(labels), settings)
        steps_to_average = set(
            np.linspace(
                len(batches) - 1, len(batches) // 2, settings.averaged_steps, dtype=int
            )
        )
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        thresholds = np.zeros(len(grades) - 1)
        for step, rows in enumerate(batches):
            entry_indices = arrays.concat_ranges(offsets[rows], features.counts[rows])
            columns = features.columns[entry_indices]
            batch = Features(
                features.counts[rows],
                columns,
                features.values[entry_indices] * scales[columns],
            )
            optimiser.step(batch, labels[rows])
            if step in steps_to_average:
                active = optimiser.active_columns()
                weights[active] += optimiser.weights(active) / len(steps_to_average)
                thresholds += optimiser.thresholds() / len(steps_to_average)
        columns = np.flatnonzero(weights)
        return cls(grades, thresholds, columns, weights[columns] * scales[columns])

    def tail_probabilities(self, features: Features) -> np.ndarray:
        """Return ``P(grade >= k)`` for each row and each grade ``k``."""
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[self.columns] = self.weights
        scores = _compute_scores(features, weights[features.columns])
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))[
            :, : len(self.grades)
        ]


class _FtrlOptimiser:
    """FTRL-Proximal optimiser. ``_pull`` and ``_squares`` are the paper's ``z`` and ``n`` accumulators.

    ``_cuts`` stores the first threshold followed by the log of each gap, which keeps the thresholds ordered.
    """

    def __init__(self, labels: np.ndarray, settings: TrainingSettings):
        self._rate = settings.learning_rate
        self._l1 = settings.l1
        self._pull, self._squares = np.zeros((2, 2**FEATURE_BITS), np.float32)
        cumulative_probs = np.bincount(labels).cumsum()[:-1] / len(labels)
        logits = np.log(cumulative_probs / (1 - cumulative_probs))
        self._cuts = np.append(logits[0], np.log(np.diff(logits)))
        self._cut_rates = np.append(
            settings.shift_rate, np.full(len(logits) - 1, settings.gap_rate)
        )
        self._cut_squares = np.ones(len(logits))

    def thresholds(self) -> np.ndarray:
        return np.append(self._cuts[0], np.exp(self._cuts[1:])).cumsum()

    def active_columns(self) -> np.ndarray:
        return np.flatnonzero(np.abs(self._pull) > self._l1)

    def weights(self, columns: np.ndarray) -> np.ndarray:
        z = self._pull[columns]
        return (
            (np.clip(z, -self._l1, self._l1) - z)
            * self._rate
            / (1 + np.sqrt(self._squares[columns]))
        )

    def step(self, batch: Features, labels: np.ndarray) -> None:
        columns, inverse = np.unique(batch.columns, return_inverse=True)
        weights = self.weights(columns)
        scores = _compute_scores(batch, weights[inverse])
        bounds = np.concatenate([[-np.inf], self.thresholds(), [np.inf]])
        lower = _sigmoid(bounds[labels] - scores)
        upper = _sigmoid(bounds[labels + 1] - scores)

        # The loss is -log(upper - lower). Its gradients are rearranged to avoid dividing by that difference.
        gradient = np.bincount(
            inverse,
            batch.values * np.repeat(1 - upper - lower, batch.counts),
            len(columns),
        )
        sum_sq = self._squares[columns]
        self._pull[columns] += (
            gradient
            - (np.sqrt(sum_sq + gradient**2) - np.sqrt(sum_sq)) / self._rate * weights
        )
        self._squares[columns] += gradient**2

        gap_term = (1 / np.expm1(np.diff(bounds)))[labels]
        bound_gradient = np.bincount(labels, lower + gap_term, len(bounds))
        bound_gradient -= np.bincount(labels + 1, 1 - upper + gap_term, len(bounds))
        cut_gradient = bound_gradient[-2:0:-1].cumsum()[::-1] * np.append(
            1, np.exp(self._cuts[1:])
        )
        self._cut_squares += cut_gradient**2
        self._cuts -= self._cut_rates * cut_gradient / np.sqrt(self._cut_squares)


def _batches(num_rows: int, settings: TrainingSettings) -> list[np.ndarray]:
    """Return the row indices of each mini-batch, reshuffled every epoch."""
    rng = np.random.default_rng(settings.seed)
    batches_per_epoch = -(-num_rows // _BATCH_ROWS)
    epochs = max(settings.min_epochs, settings.min_steps // batches_per_epoch)
    return [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(num_rows), batches_per_epoch)
    ]


def _compute_feature_relevance(features: Features, labels: np.ndarray) -> np.ndarray:
    """Score each column by its largest log-count ratio across thresholds, downweighting common features.

    Scaling by this score (Wang and Manning, ACL 2012) lets rare, predictive words outweigh common, neutral ones.
    """
    doc_freqs = _count_document_frequencies(features, np.arange(len(labels)))
    observed = np.flatnonzero(doc_freqs)
    doc_freqs = doc_freqs[observed]
    max_log_ratios = np.zeros(len(observed), np.float32)
    for label in range(labels.max()):
        freqs_below = _count_document_frequencies(
            features, np.flatnonzero(labels <= label)
        )[observed]
        fraction_below = float(np.mean(labels <= label))
        ratios = (freqs_below / fraction_below + _PRIOR_ROWS) / (
            (doc_freqs - freqs_below) / (1 - fraction_below) + _PRIOR_ROWS
        )
        max_log_ratios = np.maximum(max_log_ratios, np.abs(np.log(ratios)))
    relevance = np.zeros(2**FEATURE_BITS, np.float32)
    relevance[observed] = max_log_ratios * np.minimum(
        np.log((len(labels) + 1) / (doc_freqs + 1)) / _FULL_RARITY, 1
    )
    return _UNIT_SCALE * relevance**_RELEVANCE_POWER


def _count_document_frequencies(features: Features, rows: np.ndarray) -> np.ndarray:
    """Count how many of the given rows contain each feature."""
    doc_freqs = np.zeros(2**FEATURE_BITS, np.float32)
    offsets = arrays.lengths_to_offsets(features.counts)
    for row in rows:
        doc_freqs[features.columns[offsets[row] : offsets[row + 1]]] += 1
    return doc_freqs


def _compute_scores(features: Features, entry_weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        arrays.get_parent_indices(features.counts),
        entry_weights * features.values,
        len(features.counts),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
