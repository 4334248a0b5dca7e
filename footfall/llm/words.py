"""Tokenized text batches stored as flat arrays, and array utilities shared by the operators."""

import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: ASCII whitespace, or any non-alphanumeric ASCII character.
WHITE_SPACE = rb"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = rb"[^0-9A-Za-z\x80-\xFF]"

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_strings(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of `strings_to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_strings(
    strings: pa.Array, before: bytes = b"", after: bytes = b""
) -> pa.LargeBinaryArray:
    prefix, suffix, sep = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        prefix, strings.cast(pa.large_binary()), suffix, sep
    )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each window of `size` values. Cost is independent of `size`."""
    powers = np.full(len(hashes), GOLDEN_RATIO_64).cumprod()
    inverses = np.full(
        len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return window_sums * inverses[: len(window_sums)]


@cache
def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word `i` is `data[starts[i]:starts[i + 1]]`, including one trailing space. Text `t` contains the
    words from index `bounds[t]` up to, but not including, `bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes, lower: bool = True) -> "Words":
        """Tokenize `texts`, which must not contain nulls. `lower` lowercases ASCII letters only."""
        raw, offsets = strings_to_buffers(wrap_strings(texts, after=b" "))
        data = np.frombuffer(
            raw.tobytes().translate(_build_translation_table(separators, lower)),
            np.uint8,
        )
        is_extra_space = data == _SPACE
        is_extra_space[1:] &= data[:-1] == _SPACE
        offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
        data = data[~is_extra_space]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(data.tobytes(), starts, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_group_ids(self.bounds)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.starts) - 1

    @cached_property
    def strings(self) -> pa.LargeBinaryArray:
        return buffers_to_strings(
            self.data.translate(None, b" "), self.starts - np.arange(len(self) + 1)
        )

    def spaced(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the words at `indices`, each with its trailing space."""
        return buffers_to_strings(self.data, self.starts).take(indices)

    def only(self, indices: np.ndarray) -> "Words":
        """Return the same texts with only the words at `indices`, which must be ascending."""
        data, starts = strings_to_buffers(self.spaced(indices))
        return Words(data.tobytes(), starts, np.searchsorted(indices, self.bounds))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, so that each distinct word has a unique integer code."""
        return (
            buffers_to_strings(self.data, self.starts)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def phrase(self, start: int, size: int) -> bytes:
        """Return `size` words from word index `start`, joined by spaces."""
        return self.data[self.starts[start] : self.starts[start + size] - 1]

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words that lies within one text."""
        end_text_ids = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def packed(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack `sizes` bytes (at most eight) from each offset into a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return strided_view[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its bytes."""
        sums = (
            self.packed(self.starts[:-1], self.sizes)
            + self.sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_ids = np.flatnonzero(self.sizes > 8)
        chunk_bounds = sizes_to_offsets((self.sizes[long_ids] - 1) // 8)
        groups = offsets_to_group_ids(chunk_bounds)
        word_ids = long_ids[groups]
        offsets = 8 * (np.arange(len(groups)) - chunk_bounds[groups] + 1)
        tail_chunks = self.packed(
            self.starts[word_ids] + offsets, self.sizes[word_ids] - offsets
        )
        np.add.at(
            sums,
            word_ids,
            mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(sums)
