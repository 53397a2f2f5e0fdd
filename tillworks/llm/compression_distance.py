"""Compare how well two zstandard dictionaries compress each window of a text, and calibrate the difference."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import zstandard

WINDOW_WORDS = 8

# Minimum match length in bytes. The first byte of each word is written four times, so a four-byte prefix is enough
# to match, while a short suffix shared by two words saves nothing.
_MIN_MATCH_LENGTH = 7
_REPEATS = 3
MIN_STEM_LENGTH = _MIN_MATCH_LENGTH - _REPEATS

# A text is also scored on its worst passage of this many windows, so that a long text cannot dilute a toxic passage.
_PASSAGE_WINDOWS = 64

# zstandard sizes its hash table from the dictionary length. Without padding, entries would overwrite each other.
_PADDED_DICTIONARY_BYTES = 1 << 15

# zstandard stores a block uncompressed unless it saves several bytes. This suffix always does, so no gain is hidden.
_WINDOW_END = b" " + bytes(32)

_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")

_RIDGE = 0.05
_NEWTON_STEPS = 30


def split_words(text: str) -> list[bytes]:
    """Split text into lowercase alphanumeric tokens, encoded as UTF-8."""
    cleaned = text if text.isascii() else _OTHER_SEPARATORS.sub(" ", text)
    return cleaned.lower().encode().translate(_ASCII_SEPARATORS).split()


def build_dictionary(stems: Iterable[bytes]) -> bytes:
    """Build raw dictionary content from word prefixes. A trailing space marks a whole word."""
    return (
        b"\1".join(stem[:1] * _REPEATS + stem for stem in stems).ljust(
            _PADDED_DICTIONARY_BYTES, b"\1"
        )
        + b"\1" * 8
    )


@lru_cache(maxsize=4)
def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Setting a target length disables entropy coding, so a window's compressed size depends only on its matches.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=_MIN_MATCH_LENGTH,
        target_length=1,
        hash_log=17,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


@dataclass(frozen=True)
class DictionaryPair:
    """Raw content of the compression dictionaries for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def gains(self, text: str) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary over the ordinary one, for each window of the full text."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)
        padded_words = [word[:1] * _REPEATS + word for word in split_words(text)]
        windows = (
            b" ".join(words) + _WINDOW_END
            for words in batched(padded_words, WINDOW_WORDS)
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ],
            np.int32,
        )


def _features(flag_counts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix from flag counts and text lengths. All unflagged texts get identical features."""
    has_flags = flag_counts > 0
    return np.column_stack(
        (
            np.ones(len(has_flags)),
            has_flags,
            np.log(np.maximum(flag_counts, 1)),
            has_flags * np.log1p(window_counts),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """The minimum gain that flags a window, and the logistic regression weights that map flags to a probability."""

    least_gain: int
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, flag_counts: np.ndarray, window_counts: np.ndarray, is_toxic: np.ndarray
    ) -> Calibration:
        """Fit by minimising log loss. `flag_counts[i, g]` is the number of windows in text i with a gain above g."""
        fits = []
        for min_gain, counts in enumerate(flag_counts.T, 1):
            features = _features(counts, window_counts)
            weights = np.zeros(features.shape[1])
            for _ in range(_NEWTON_STEPS):
                probs = _sigmoid(features @ weights)
                hessian = (
                    features.T * probs * (1 - probs)
                ) @ features + _RIDGE * np.eye(len(weights))
                weights -= np.linalg.solve(
                    hessian, features.T @ (probs - is_toxic) + _RIDGE * weights
                )
            loss = np.logaddexp(
                0, np.where(is_toxic, -1, 1) * (features @ weights)
            ).sum()
            fits.append(
                (
                    loss + _RIDGE * weights @ weights / 2,
                    min_gain,
                    tuple(weights.tolist()),
                )
            )
        return cls(*min(fits)[1:])

    def score(self, gains: np.ndarray) -> float:
        """Return the toxicity probability of the full text or of its worst passage, whichever is higher."""
        prefix_sums = np.concatenate(([0], np.cumsum(gains >= self.least_gain)))
        span = min(len(gains), _PASSAGE_WINDOWS)
        flag_counts = np.array(
            [
                prefix_sums[-1],
                (prefix_sums[span:] - prefix_sums[: len(prefix_sums) - span]).max(),
            ]
        )
        return _sigmoid(
            _features(flag_counts, np.array([len(gains), span])) @ self.weights
        ).max()
