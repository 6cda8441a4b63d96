"""Tokenize whole documents using a ``tokenizers`` definition file.

The ids match ``Tokenizer.encode`` without added special tokens. Standard byte-level BPE
vocabularies use a fast path that is several times faster. Their merges never cross pre-tokenizer
boundaries, so texts are split into chunks at guaranteed boundaries and each distinct chunk in a
batch is encoded only once, with ``tiktoken``. All other cases fall back to the original tokenizer.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from kerbside.llm.batches import lengths_to_offsets, split_text_batches

_CHUNK_BYTES = 8 << 20

# The word-splitting regex used by every byte-level pre-tokenizer.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_STANDARD_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_CHUNK_DELIMITER = "\0"

_WHITESPACE = b" \t\n\r"
_PUNCTUATION = b".,;:!?"
_ALPHANUMERIC = bytes(byte for byte in range(128) if chr(byte).isalnum())
# Covers every possible first byte of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast ``tokenizer`` with its end-of-document id and token id dtype.

    ``quick`` broadcasts the equivalent ``tiktoken`` encoding, or ``None`` if there is no fast path.
    """

    tokenizer: Broadcast
    quick: Broadcast
    end_id: int
    id_type: np.dtype

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text as token ids and append the end-of-document id."""
        fast_encoder = self.quick.value
        special_tokens = (
            [token.encode() for token in fast_encoder.special_tokens_set]
            if fast_encoder
            else [b""]
        )
        fast_path_mask = [
            not any(token in text for token in special_tokens) for text in texts
        ]
        fast_ids = _encode_by_chunk(
            fast_encoder, list(compress(texts, fast_path_mask)), self.id_type
        )
        end_token = np.array([self.end_id], self.id_type)
        return [
            np.concatenate(
                [next(fast_ids) if use_fast else self._encode_whole(text), end_token]
            )
            for text, use_fast in zip(texts, fast_path_mask, strict=True)
        ]

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        """Split the batches by size and yield each with the token ids of its ``text`` column."""
        for batch in split_text_batches(batches, _CHUNK_BYTES):
            yield batch, self.encode(batch["text"].to_pylist())

    def _encode_whole(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        encoding = self.tokenizer.value.encode(decoded, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)


def load_vocabulary(
    spark: SparkSession, file_name: str, end_id: int, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer from ``directory`` (default: ``$TOKENIZER_DIR``) and broadcast it."""
    tokenizer = Tokenizer.from_file(
        str(Path(directory or os.environ["TOKENIZER_DIR"], file_name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_id = max(end_id, *tokenizer.get_vocab().values())
    broadcast = spark.sparkContext.broadcast
    return Vocabulary(
        broadcast(tokenizer),
        broadcast(_build_tiktoken_encoding(json.loads(tokenizer.to_str()), max_id + 1)),
        end_id,
        np.dtype("<u2" if max_id < 1 << 16 else "<u4"),
    )


def _build_tiktoken_encoding(definition: dict, delimiter_id: int) -> Encoding | None:
    """Build an equivalent ``tiktoken`` encoding. ``delimiter_id`` must be an unused token id.

    Return ``None`` unless the vocabulary is standard byte-level BPE with ids in merge order.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_BPE_OPTIONS))
        or not _STANDARD_PRE_TOKENIZER.items() <= pre_tokenizer.items()
    ):
        return None
    # The definition stores printable bytes as themselves and the rest as code points from 256 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = dict(
        zip(
            map(chr, [*printable, *range(256, 512)]),
            printable + unprintable,
            strict=False,
        )
    )
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    return Encoding(
        "chunks",
        pat_str=_WORD_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): vocab[token]
            for token in (*char_to_byte, *merged)
        },
        special_tokens=added_tokens | {_CHUNK_DELIMITER: delimiter_id},
    )


def _encode_by_chunk(
    encoder: Encoding, texts: list[bytes], id_type: np.dtype
) -> Iterator[np.ndarray]:
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = _find_word_boundaries(data)
    # A boundary at a text's last byte is unreliable because the lookahead reads into the next text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = _build_binary_array(boundaries, data).dictionary_encode()

    distinct_chunks = _CHUNK_DELIMITER.encode().join(
        [*chunks.dictionary.to_numpy(zero_copy_only=False), b""]
    )
    ids = encoder.encode_to_numpy(
        distinct_chunks.decode(errors="replace"), allowed_special="all"
    )
    is_delimiter = ids == encoder.max_token_value
    sizes = (np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1) * id_type.itemsize
    encoded = _build_binary_array(
        lengths_to_offsets(sizes), ids[~is_delimiter].astype(id_type)
    ).take(chunks.indices)

    _, offset_buffer, id_buffer = encoded.buffers()
    id_offsets = np.frombuffer(offset_buffer, np.int64)[
        np.searchsorted(boundaries, text_offsets)
    ]
    for start, end in pairwise(id_offsets.tolist()):
        yield np.frombuffer(id_buffer[start:end], id_type)


def _build_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of guaranteed pre-tokenizer boundaries over offsets 0 to ``len(data)``.

    The last whitespace character before a word starts a new match: a space attaches to the word,
    while other whitespace is matched separately. Punctuation after a letter or digit also starts
    a new match.
    """

    def match_bytes(values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_last_whitespace = (
        match_bytes(_WHITESPACE)[:-1] & ~match_bytes(_WHITESPACE_LEAD_BYTES)[1:]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & (
        np.frombuffer(data, np.uint8)[:-1] != ord(" ")
    )
    is_boundary[1:-1] |= match_bytes(_ALPHANUMERIC)[:-1] & match_bytes(_PUNCTUATION)[1:]
    return is_boundary
