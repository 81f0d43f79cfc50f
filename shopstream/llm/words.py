"""Vectorised tokenization of text batches into flat arrays of words."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shopstream.llm.arrays import lengths_to_offsets

# Separators are ASCII, so splitting UTF-8 at the byte level never breaks a multi-byte character.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass
class TokenizedTexts:
    """The words of a batch of texts, flattened in order. Text `i` spans `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @property
    def codes(self) -> np.ndarray:
        """The dictionary index of each word. Two words share a code if and only if they are equal."""
        return self._encoded.indices.to_numpy()

    @property
    def distinct(self) -> np.ndarray:
        """The distinct words as UTF-8 bytes, indexed by code."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """Signed 64-bit word hashes, indexed by code, that identify words across tasks."""
        return np.fromiter(map(xxh3_64_intdigest, self.distinct), np.uint64).view(
            np.int64
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_unicode_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def split_words(
    texts: list[bytes],
    separators: bytes = WHITE_SPACE,
    marks: bytes = b"",
    lower: bool = False,
) -> TokenizedTexts:
    """Split texts on `separators`, treating each run of `marks` as a separate word. `lower` lowercases A-Z."""
    joined = b" ".join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    class_table = bytes(
        0 if code in separators else 2 if code in marks else 1 for code in range(256)
    )
    byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
    edges = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    starts, ends = (
        (edges[byte_classes[edges + 1] > 0], edges[byte_classes[edges] > 0])
        if marks
        else (edges[::2], edges[1::2])
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return TokenizedTexts(
        values, bounds, starts - np.repeat(text_starts[:-1], np.diff(bounds))
    )
