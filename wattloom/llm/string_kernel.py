"""A support vector machine over the gap-weighted subsequence kernel (Lodhi et al., 2002), with Nyström landmarks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import (
    splitmix64,
    lengths_to_offsets,
    segment_positions,
    strings_to_buffers,
)

_CHARACTERS_AT_ONCE = 1 << 15
_WORDS_AT_ONCE, _POINTS_AT_ONCE = 64, 2048
_MATCHES_PER_BATCH = 1 << 17
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that measures word similarity by shared subsequences of the given ``lengths``.

    Words are padded with a space on each side. An occurrence may skip up to ``max_gaps`` characters, and each
    skipped character multiplies its weight by ``decay``. A word's occurrence weights are L2-normalized, and
    subsequences are hashed to ``bits`` bits.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.6
    bits: int = 22

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` (rows) and ``landmarks`` (columns).

        Matching subsequences are processed in batches to bound memory use, even for long, similar words.
        """
        columns, features, weights = self._sparse(landmarks)
        order = np.argsort(features, kind="stable")
        columns = columns[order]
        features = features[order]
        weights = weights[order]
        kernel = np.zeros((len(words), len(landmarks)), np.float32)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            rows, word_features, word_weights = self._sparse(
                words[start : start + _WORDS_AT_ONCE]
            )
            first_match = np.searchsorted(features, word_features)
            n_matches = np.searchsorted(features, word_features, "right") - first_match
            block = kernel[start : start + _WORDS_AT_ONCE]
            sums = np.zeros(block.size)
            splits = (
                np.flatnonzero(np.diff(np.cumsum(n_matches) // _MATCHES_PER_BATCH)) + 1
            )
            for batch in map(slice, [0, *splits], [*splits, len(n_matches)]):
                match_idx = np.repeat(
                    first_match[batch], n_matches[batch]
                ) + segment_positions(n_matches[batch])
                cells = (
                    np.repeat(rows[batch], n_matches[batch]) * len(landmarks)
                    + columns[match_idx]
                )
                sums += np.bincount(
                    cells,
                    np.repeat(word_weights[batch], n_matches[batch])
                    * weights[match_idx],
                    block.size,
                )
            block[:] = sums.reshape(block.shape)
        return kernel

    def combine(
        self, landmarks: pa.Array, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sum of the landmarks' feature vectors as sparse (feature hashes, weights) arrays."""
        rows, features, weights = self._sparse(landmarks)
        features, inverse = np.unique(features, return_inverse=True)
        return features, np.bincount(
            inverse, coefficients[rows] * weights, len(features)
        )

    def against(self, words: pa.Array, feature_weights: np.ndarray) -> np.ndarray:
        """Compute the kernel between each word and a sum of landmarks, given as dense weights indexed by hash."""
        kernel = np.zeros(len(words), np.float32)
        for rows, occurrences in self._occurrences(words):
            kernel[rows] = sum(
                weight * feature_weights[features].sum(axis=0, dtype=float)
                for features, weight in occurrences
            )
        return kernel

    def _sparse(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for rows, occurrences in self._occurrences(words):
            for features, weight in occurrences:
                entries.append(
                    (
                        np.tile(rows, len(features)),
                        features.ravel(),
                        np.full(features.size, weight),
                    )
                )
        return tuple(map(np.concatenate, zip(*entries)))

    def _occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, Iterator[tuple[np.ndarray, float]]]]:
        """Yield the row indices and each gap pattern's (hashes, weight) for every batch of equal-length words."""
        padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        code_points = np.frombuffer(
            strings_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(padded).to_numpy()
        starts = lengths_to_offsets(lengths)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            batch_size = max(1, _CHARACTERS_AT_ONCE // length)
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                yield rows, self._patterns(
                    code_points[starts[rows] + np.arange(length)[:, None]]
                )

    def _patterns(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        patterns = [
            ((0, *tail_offsets), self.decay ** (tail_offsets[-1] - len(tail_offsets)))
            for length in self.lengths
            for tail_offsets in combinations(
                range(1, min(len(code_points), length + self.max_gaps)), length - 1
            )
        ]
        norm = (
            sum(
                (len(code_points) - offsets[-1]) * weight**2
                for offsets, weight in patterns
            )
            ** 0.5
        )
        positions = range(1, max(self.lengths) + 1)
        position_hashes = [
            (splitmix64(code_points + (pos << 24)) >> (64 - self.bits)).view(np.intp)
            for pos in positions
        ]
        for offsets, weight in patterns:
            n_windows = len(code_points) - offsets[-1]
            features = position_hashes[0][:n_windows]
            for hashes, offset in zip(position_hashes[1:], offsets[1:]):
                features = features ^ hashes[offset : offset + n_windows]
            yield features, weight / norm


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose margin for a word is ``bias + sum(coefficient * kernel(word, landmark))`` over ``landmarks``."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: list[str],
        words: list[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> KernelMachine:
        """Minimise the squared hinge loss of ``words`` with ``labels`` of 1 and -1, in the span of the landmarks."""
        landmark_array = pa.array(landmarks, pa.string())
        eigvals, eigvecs = np.linalg.eigh(
            kernel.matrix(landmark_array, landmark_array).astype(np.float64)
        )
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        embeddings = np.ones((len(words), whitening.shape[1] + 1), np.float32)
        for start in range(0, len(words), _POINTS_AT_ONCE):
            rows = slice(start, start + _POINTS_AT_ONCE)
            embeddings[rows, :-1] = (
                kernel.matrix(pa.array(words[rows], pa.string()), landmark_array)
                @ whitening
            )
        weights = _fit_linear_svm(embeddings, labels, costs)
        return cls(kernel, landmarks, whitening @ weights[:-1], float(weights[-1]))

    def scorer(self) -> KernelScorer:
        """Build a scorer that sums the landmarks up front, since the kernel is linear in the subsequence features."""
        features, weights = self.kernel.combine(
            pa.array(self.landmarks, pa.string()), self.coefficients
        )
        feature_weights = np.zeros(1 << self.kernel.bits, np.float32)
        feature_weights[features] = weights
        return KernelScorer(self.kernel, feature_weights, self.bias)


@dataclass(frozen=True)
class KernelScorer:
    kernel: SubsequenceKernel
    combined: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.kernel.against(words, self.combined) + np.float32(self.bias)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal SVM problem by Newton's method with backtracking line search (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (features @ weights), 0)
        return float(weights @ weights + costs @ slack**2)

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        active_set = np.flatnonzero(labels * (features @ weights) < 1)
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows in np.array_split(active_set, len(active_set) // _POINTS_AT_ONCE + 1):
            scaled = features[rows] * np.sqrt(costs[rows], dtype=np.float32)[:, None]
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (labels[rows] * np.sqrt(costs[rows])).astype(np.float32)
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - weights
        current_loss = loss(weights)
        new_weights = next(
            (
                weights + step / 2**k
                for k in range(12)
                if loss(weights + step / 2**k) < current_loss
            ),
            None,
        )
        if new_weights is None or loss(weights := new_weights) > 0.999 * current_loss:
            break
    return weights
