"""Word-level sparse suffix trees, built in memory within a single task.

Only suffixes that start at an anchor are indexed (Kärkkäinen and Ukkonen, "Sparse Suffix Trees",
1996). A window's anchor is its minimizer, the n-gram with the lowest hash. Identical windows have
the same anchor at the same offset, so every duplicate window can be found through its anchor. Each
leaf includes the words of all windows that selected its anchor, so a subtree needs no other text.
"""

from typing import NamedTuple

import numpy as np

from kerbside.llm.words import Words

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Leaves(NamedTuple):
    """Each leaf's ``text`` index, ``anchor`` position, and its windows' ``start`` and ``end``."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_leaves(words: Words, window: int, anchor_words: int) -> Leaves:
    """Group all sliding windows by anchor. Ties are broken in favor of the leftmost n-gram."""
    text_idx, starts, hashes = words.shingles(anchor_words)
    minimizers = (hashes & ~_POSITION_MASK) | starts.astype(np.uint64)
    covered = 1
    shingles_per_window = window - anchor_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    full_windows = np.flatnonzero(starts + window <= words.first[text_idx + 1])
    window_anchors = (minimizers[full_windows] & _POSITION_MASK).astype(np.int64)
    anchors, first_idx, n_windows = np.unique(
        window_anchors, return_index=True, return_counts=True
    )
    leaf_starts = starts[full_windows[first_idx]]
    return Leaves(
        text_idx[full_windows[first_idx]],
        anchors,
        leaf_starts,
        leaf_starts + n_windows - 1 + window,
    )


class Subtree:
    """A compacted trie over the rows of ``paths``, stored as the sorted leaf order and the longest
    common prefix (LCP) length of each pair of adjacent leaves."""

    def __init__(self, paths: np.ndarray) -> None:
        sort_keys = (
            np.ascontiguousarray(paths)
            .view(f"V{paths.shape[1] * paths.itemsize}")
            .ravel()
        )
        order = np.argsort(sort_keys)
        self._place = np.argsort(order)
        matches_previous = paths[order[1:]] == paths[order[:-1]]
        self._branch_depths = np.logical_and.accumulate(matches_previous, axis=1).sum(
            axis=1
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` deep."""
        return np.concatenate([[0], np.cumsum(self._branch_depths < depth)])[
            self._place
        ]


def find_duplicate_spans(
    passages: Words, left_lengths: np.ndarray, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span in each passage that duplicates a lower-ranked document.

    Each leaf has one passage, with ``left_lengths`` words before the anchor. Leaves must be sorted
    by rank. Leaves under the same node at depth ``d`` share ``d`` words starting at the anchor.
    They share a full window if the preceding ``window - d`` words also match, which is checked
    using a trie of the reversed left contexts. All windows of a leaf overlap, so its duplicate
    windows form a single span. The end is 0 for leaves with no duplicates.
    """
    codes = passages.codes()
    offsets = np.arange(window)
    anchors = (passages.first[:-1] + left_lengths)[:, None]
    right_lengths = passages.counts - left_lengths

    def build_tree(positions: np.ndarray, lengths: np.ndarray) -> Subtree:
        return Subtree(
            np.where(offsets < lengths[:, None], codes.take(positions, mode="clip"), -1)
        )

    right_tree = build_tree(anchors + offsets, right_lengths)
    left_tree = build_tree(anchors - 1 - offsets, left_lengths)
    starts = np.zeros_like(right_lengths)
    ends = np.zeros_like(right_lengths)
    for n_before in range(left_lengths.max() + 1):
        candidates = np.flatnonzero(
            (n_before <= left_lengths) & (window - n_before <= right_lengths)
        )
        window_keys = right_tree.nodes_at(window - n_before) * len(
            left_lengths
        ) + left_tree.nodes_at(n_before)
        _, first_idx, group_idx = np.unique(
            window_keys[candidates], return_index=True, return_inverse=True
        )
        duplicates = candidates[
            ranks[candidates] > ranks[candidates[first_idx]][group_idx]
        ]
        starts[duplicates] = left_lengths[duplicates] - n_before
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return starts, ends
