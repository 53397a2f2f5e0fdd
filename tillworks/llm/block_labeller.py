"""A bidirectional LSTM that labels each block of a page as main text or not, in NumPy.

A block enters as the sum of the vectors of its hashed path, the mean of those of its hashed words, and a few
measurements. The input and forget gates are coupled, which keeps the cells bounded on pages of any length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np

from tillworks.llm.html_blocks import Block
from tillworks.llm.ragged import lengths_to_offsets, concat_ranges

_PATH_SLOTS, _PATH_WIDTH = 1 << 16, 12
_WORD_SLOTS, _WORD_WIDTH = 1 << 14, 4
_NUM_NUMERIC_FEATURES = 6
_INPUT_SIZE = _PATH_WIDTH + _WORD_WIDTH + _NUM_NUMERIC_FEATURES
_HIDDEN_SIZE = 24

_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.03

# Word vectors learn more slowly, or they would memorise the rare words of the training pages.
_WORD_LEARNING_RATE_SCALE = 0.1

Weights = dict[str, np.ndarray]


class Features(NamedTuple):
    """The blocks of one or more pages, end to end."""

    blocks_per_page: np.ndarray
    path_slots: np.ndarray
    path_lengths: np.ndarray
    word_slots: np.ndarray
    word_lengths: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> Features:
        """Hash and measure the blocks of pages."""
        blocks = [block for page in pages for block in page]
        paths = [
            [0, *sorted(crc32(step.encode()) for step in block.path)]
            for block in blocks
        ]
        words = [block.text.encode().lower().split() for block in blocks]
        measures = [
            (
                math.log(len(block.text)) / 2 - 2,
                block.linked_share,
                block.text[-1] in ".!?",
                len(own) <= 3,
                math.log1p(block.closed_before),
                math.log1p(block.opened_before),
            )
            for block, own in zip(blocks, words)
        ]
        return cls(
            np.array([len(page) for page in pages], np.int64),
            np.array([slot for path in paths for slot in path], np.int64) % _PATH_SLOTS,
            np.array([len(path) for path in paths], np.int64),
            np.array([slot for own in words for slot in map(crc32, own)], np.uint32)
            % _WORD_SLOTS,
            np.array([len(own) for own in words], np.int64),
            np.array(measures, np.float32).reshape(-1, _NUM_NUMERIC_FEATURES),
        )

    @classmethod
    def joined(cls, parts: Sequence[Features]) -> Features:
        """The pages of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _ForwardPass:
    """One run of the network over some pages, which remembers what its gradients need.

    All pages advance together, longest first, so step t concerns the first few of them and nothing is padded.
    The leading axis of the recurrent arrays is the direction of reading.
    """

    def __init__(self, weights: Weights, features: Features):
        self._weights, self._features = weights, features
        paths = np.add.reduceat(
            weights["path"][features.path_slots],
            lengths_to_offsets(features.path_lengths)[:-1],
        )
        words = np.add.reduceat(
            weights["word"][features.word_slots],
            lengths_to_offsets(features.word_lengths)[:-1],
        )
        words /= features.word_lengths[:, None]
        self._inputs = np.hstack((paths, words, features.measures))

        longest_first = np.argsort(-features.blocks_per_page, kind="stable")
        running = np.cumsum(np.bincount(features.blocks_per_page)[:0:-1])[::-1]
        page = longest_first[concat_ranges(np.zeros_like(running), running)]
        time = np.repeat(np.arange(len(running)), running)
        bounds = lengths_to_offsets(features.blocks_per_page)
        self._order = np.stack((bounds[page] + time, bounds[page + 1] - 1 - time))
        self._steps = [
            slice(start, end)
            for start, end in pairwise(lengths_to_offsets(running).tolist())
        ]

        self._gates = self._inputs[self._order] @ weights["input"] + weights["bias"]
        self._cells, self._states = np.empty(
            (2, *self._order.shape, _HIDDEN_SIZE), self._gates.dtype
        )
        cell = state = np.zeros_like(self._cells[:, self._steps[0]])
        for step in self._steps:
            gates = self._gates[:, step]
            pages = step.stop - step.start
            gates[:] = _sigmoid(gates + state[:, :pages] @ weights["state"])
            forget = gates[..., :_HIDDEN_SIZE]
            show = gates[..., _HIDDEN_SIZE:-_HIDDEN_SIZE]
            proposal = gates[..., -_HIDDEN_SIZE:]
            self._cells[:, step] = cell = forget * cell[:, :pages] + (1 - forget) * (
                2 * proposal - 1
            )
            self._states[:, step] = state = show * np.tanh(cell)

        self.logits = self._inputs @ weights["direct"]
        for order, votes in zip(self._order, self._states @ weights["output"]):
            self.logits[order] += votes[:, 0]

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate through time. Those of `path` and `word` have one row per slot of the features."""
        weights = self._weights
        d_votes = d_logits[self._order][..., None]
        d_states = d_votes * weights["output"].swapaxes(1, 2)
        d_cells = np.zeros_like(self._cells)
        d_gates = np.empty_like(self._gates)
        earlier_states = np.zeros_like(self._states)
        for earlier, step in reversed(list(pairwise([None, *self._steps]))):
            before = earlier and slice(
                earlier.start, earlier.start + step.stop - step.start
            )
            gates = self._gates[:, step]
            squashed = np.tanh(self._cells[:, step])
            forget = gates[..., :_HIDDEN_SIZE]
            show = gates[..., _HIDDEN_SIZE:-_HIDDEN_SIZE]
            proposal = gates[..., -_HIDDEN_SIZE:]
            d_cell = d_cells[:, step] + d_states[:, step] * show * (1 - squashed**2)
            d_forget = d_cell * (
                (self._cells[:, before] if before else 0) - (2 * proposal - 1)
            )
            d_outputs = np.concatenate(
                (d_forget, d_states[:, step] * squashed, 2 * d_cell * (1 - forget)),
                axis=2,
            )
            d_gates[:, step] = d_outputs * gates * (1 - gates)
            if before:
                d_cells[:, before] = d_cell * forget
                d_states[:, before] += d_gates[:, step] @ weights["state"].swapaxes(
                    1, 2
                )
                earlier_states[:, step] = self._states[:, before]

        d_inputs = d_logits[:, None] * weights["direct"]
        for order, d_ordered in zip(
            self._order, d_gates @ weights["input"].swapaxes(1, 2)
        ):
            d_inputs[order] += d_ordered
        path_lengths = self._features.path_lengths
        word_lengths = self._features.word_lengths
        return {
            "path": np.repeat(d_inputs[:, :_PATH_WIDTH], path_lengths, axis=0),
            "word": np.repeat(
                d_inputs[:, _PATH_WIDTH:-_NUM_NUMERIC_FEATURES] / word_lengths[:, None],
                word_lengths,
                axis=0,
            ),
            "input": self._inputs[self._order].swapaxes(1, 2) @ d_gates,
            "state": earlier_states.swapaxes(1, 2) @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": self._states.swapaxes(1, 2) @ d_votes,
            "direct": d_logits @ self._inputs,
        }


def _init_weights(random: np.random.Generator) -> Weights:
    """Hashed vectors start at zero, so a tag or word that training never saw has no say."""
    weights = {
        "path": np.zeros((_PATH_SLOTS, _PATH_WIDTH)),
        "word": np.zeros((_WORD_SLOTS, _WORD_WIDTH)),
        "input": random.normal(0, 0.3, (2, _INPUT_SIZE, 3 * _HIDDEN_SIZE)),
        "state": random.normal(0, 0.2, (2, _HIDDEN_SIZE, 3 * _HIDDEN_SIZE)),
        "bias": np.zeros((2, 1, 3 * _HIDDEN_SIZE)),
        "output": random.normal(0, 0.2, (2, _HIDDEN_SIZE, 1)),
        "direct": random.normal(0, 0.5, _INPUT_SIZE),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _sum_by_slot(slots: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(slots, return_inverse=True)
    return distinct, np.column_stack(
        [np.bincount(inverse, values) for values in rows.T]
    )


@dataclass(frozen=True)
class BlockLabeller:
    """The trained network, of about 3.5 MB."""

    weights: Weights

    @classmethod
    def fit(
        cls, pages: Sequence[tuple[Sequence[Block], Sequence[bool]]], steps: int
    ) -> BlockLabeller:
        """Train with Adam on non-empty pages, each given with the labels of its blocks. The result is repeatable."""
        random = np.random.default_rng(0)
        features = [Features.of([blocks]) for blocks, _ in pages]
        labels = [np.array(own) for _, own in pages]
        weights = _init_weights(random)
        means, squares = (
            {name: np.zeros_like(values) for name, values in weights.items()}
            for _ in range(2)
        )
        for step in range(steps):
            chosen = random.integers(len(pages), size=_PAGES_PER_STEP)
            batch = Features.joined([features[page] for page in chosen])
            run = _ForwardPass(weights, batch)
            errors = _sigmoid(run.logits) - np.concatenate(
                [labels[page] for page in chosen]
            )
            rate = _LEARNING_RATE * (1 - step / steps)
            for name, gradient in run.gradients(errors).items():
                slots = {"path": batch.path_slots, "word": batch.word_slots}.get(name)
                rows, gradient = (
                    (slice(None), gradient)
                    if slots is None
                    else _sum_by_slot(slots, gradient)
                )
                means[name][rows] = mean = 0.9 * means[name][rows] + 0.1 * gradient
                squares[name][rows] = square = (
                    0.99 * squares[name][rows] + 0.01 * gradient**2
                )
                share = _WORD_LEARNING_RATE_SCALE if name == "word" else 1
                weights[name][rows] -= share * rate * mean / (np.sqrt(square) + 0.01)
        return cls(weights)

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        features = Features.of(pages)
        is_main = (
            _ForwardPass(self.weights, features).logits > 0
            if any(pages)
            else np.empty(0, bool)
        )
        return np.split(is_main, np.cumsum(features.blocks_per_page)[:-1])
