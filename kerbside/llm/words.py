"""Word tokenization and shingling. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from kerbside.llm.batches import enumerate_runs, lengths_to_offsets
from kerbside.llm.hashing import hash_ranges

WORD_COUNT = r"CAST(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+') AS bigint)"


class Words:
    """The words of a batch of UTF-8 texts, stored contiguously and indexed from 0.

    ``counts`` holds each text's word count and ``first`` the index of its first word.
    """

    def __init__(self, texts: list[bytes]) -> None:
        normalized = [b" ".join([*text.split(), b""]) for text in texts]
        self._data = b"".join(normalized)
        space_offsets = np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord(" "))
        self._offsets = np.concatenate([[0], space_offsets + 1])
        self.first = np.searchsorted(
            self._offsets, lengths_to_offsets([len(text) for text in normalized])
        )
        self.counts = np.diff(self.first)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> map:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        slices = map(
            slice, self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist()
        )
        return map(self._data.__getitem__, slices)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase from :meth:`phrases`."""
        return hash_ranges(self._data, self._offsets[starts], self._offsets[ends] - 1)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every ``length``-word shingle.

        Duplicates are included. A shorter text yields one shingle, or none if it has no words.
        """
        shingle_counts = np.maximum(
            self.counts - length + 1, np.minimum(self.counts, 1)
        )
        text_idx, positions = enumerate_runs(shingle_counts)
        starts = self.first[text_idx] + positions
        return (
            text_idx,
            starts,
            self.hashes(starts, np.minimum(starts + length, self.first[text_idx + 1])),
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, assigning one integer code per distinct word."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        return words.dictionary_encode().indices.to_numpy()
