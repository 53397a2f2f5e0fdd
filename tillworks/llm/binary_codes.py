"""Learned binary codes and multi-index hashing for exact Hamming radius search.

Rotations are learned by iterative quantisation (Gong and Lazebnik, CVPR 2011). The index follows Norouzi, Punjani
and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.ragged import lengths_to_offsets, concat_ranges

_QUANTISATION_ROUNDS = 20


def _fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimises the error of quantising points to the vertices of a binary hypercube."""
    rotation, _ = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))
    for _ in range(_QUANTISATION_ROUNDS):
        u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vh
    return rotation


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as the sign bits of their rotated principal components, split into substrings."""

    centre: np.ndarray
    directions: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_substrings: int, substring_bits: int
    ) -> BinaryEncoder:
        """Fit the encoder on a sample, using multiple rotations if the code length exceeds the vector dimension."""
        num_bits = num_substrings * substring_bits
        centre = np.median(sample, axis=0)
        # Only signs are kept, so each point can be normalised to stop outliers from dominating the fit.
        centred = sample - centre
        centred /= np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ components
        rng = np.random.default_rng(0)
        rotated = [
            components @ _fit_rotation(projected, rng)
            for _ in range(0, num_bits, components.shape[1])
        ]
        return cls(centre, np.hstack(rotated)[:, :num_bits], substring_bits)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row, with each substring packed into an integer."""
        signs = ((vectors - self.centre) @ self.directions > 0).reshape(
            len(vectors), -1, self.substring_bits
        )
        return signs @ (1 << np.arange(self.substring_bits, dtype=np.uint16))


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `query` to each code in `codes`."""
    return np.bitwise_count(codes ^ query).sum(axis=-1, dtype=np.int32)


class MultiIndex:
    """Index with one hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._codes = codes
        self._tables = np.arange(codes.shape[1]) << substring_bits
        buckets = (codes + self._tables).ravel()
        self._rows = (np.argsort(buckets, kind="stable") // codes.shape[1]).astype(
            np.int32
        )
        self._sizes = np.bincount(buckets, minlength=codes.shape[1] << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << substring_bits))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flip_weights = np.sort(popcounts).astype(np.int64)

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance `radius` of `query`.

        Table i of m is probed with radius (radius - i) // m. By the pigeonhole principle, a code that matches
        in no table differs in at least radius + 1 bits, so there are no false negatives.
        """
        probe_radii = (radius - np.arange(len(query))) // len(query)
        num_probes = np.searchsorted(self._flip_weights, probe_radii, "right")
        buckets = (
            np.repeat(query + self._tables, num_probes)
            ^ self._flips[concat_ranges(np.zeros_like(num_probes), num_probes)]
        )
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distances(self._codes.take(candidates, axis=0), query) <= radius
        ]
