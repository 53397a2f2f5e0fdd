"""Byte-pair encoding (BPE) merges as a streaming transducer with bounded lookahead.

Unread input can change earlier tokens only through a chain of merges of increasing rank, each of which extends one
token further back (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The longest such chain in the
merge list is a sufficient lookahead: a token that ends that far before the last byte read is final.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tillworks.llm.ragged import lengths_to_offsets, concat_ranges


def compute_lookahead_bound(merges: np.ndarray, token_widths: np.ndarray) -> int:
    """Return the number of lookahead bytes after which further input cannot change a token.

    `merges` holds (left, right, merged) ids in rank order, and `token_widths` the byte length of each token.
    """
    # Per token, the maximum distance from its start to unread input that can still affect it.
    lookaheads = [0] * len(token_widths)
    merge_inputs = set()
    token_widths = token_widths.tolist()
    for left, right, merged in merges.tolist():
        if merged in merge_inputs:
            raise ValueError(
                "A token is merged further before it is made, so no lookahead is sufficient"
            )
        merge_inputs.update((left, right))
        lookaheads[left] = max(lookaheads[left], token_widths[left] + lookaheads[right])
        lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
    # Add one for the last byte read, whose token depends on whether it ends the word.
    return max(lookaheads) + 1


class MergeTransducer:
    """Encodes the bytes of words as token ids, buffering at most `window` bytes per word regardless of its length.

    Words are processed in lockstep, one segment of a flat array each, so that NumPy can vectorize the merges.
    """

    def __init__(
        self,
        merges: np.ndarray,
        token_widths: np.ndarray,
        inner_ids: np.ndarray,
        final_ids: np.ndarray,
    ):
        """`inner_ids` and `final_ids` map each byte to its word-internal and word-final token id."""
        self.lookahead = compute_lookahead_bound(merges, token_widths)
        self.window = 4 * self.lookahead
        self._widths = token_widths
        self._inner_ids = inner_ids
        self._final_ids = final_ids
        self._pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)
        self._no_merge = len(merges)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = self._no_merge
        return ranks

    def _merge(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges in each segment. The result holds each token's id at its first byte and -1 elsewhere."""
        result = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        while len(tokens):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            min_rank_per_token = np.repeat(min_ranks, lengths)
            is_active = min_rank_per_token < self._no_merge
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = tokens[finished]

            # If the lowest-rank pair overlaps itself, as in "aaaa", merge every second occurrence from the left.
            merge_idx = np.flatnonzero(is_active & (ranks == min_rank_per_token))
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) & 1 == 0]
            tokens[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False

            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
                min_ranks < self._no_merge
            ]
            remaining = np.flatnonzero(is_active)
            tokens = tokens[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self._ranks(tokens[stale], tokens[stale + 1])
        return result

    def stable_tokens(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize the non-empty words `data[offsets[i]:offsets[i + 1]]` one window at a time.

        After each window, yield the finalized tokens and the word index of each.
        """
        word_indices = np.arange(len(offsets) - 1)
        cursors = offsets[:-1].astype(np.int64)
        ends = offsets[1:]
        while len(word_indices):
            lengths = np.minimum(ends - cursors, self.window)
            is_last_window = cursors + lengths == ends
            bounds = lengths_to_offsets(lengths)
            tokens = self._inner_ids[data[concat_ranges(cursors, lengths)]]
            tokens[bounds[1:][is_last_window] - 1] = self._final_ids[
                data[ends[is_last_window] - 1]
            ]
            merged = self._merge(tokens, lengths)

            starts = np.flatnonzero(merged >= 0)
            tokens = merged[starts]
            segments = np.repeat(np.arange(len(word_indices)), lengths)[starts]
            is_stable = is_last_window[segments] | (
                starts + self._widths[tokens] + self.lookahead <= bounds[1:][segments]
            )
            tokens = tokens[is_stable]
            segments = segments[is_stable]
            yield tokens, word_indices[segments]
            cursors = cursors + np.bincount(
                segments, self._widths[tokens], len(word_indices)
            ).astype(np.int64)
            word_indices = word_indices[~is_last_window]
            cursors = cursors[~is_last_window]
            ends = ends[~is_last_window]
