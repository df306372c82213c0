"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# The odd base of the polynomial hash, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C13
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def make_byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table over byte values that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NON_WHITESPACE_MASK = ~make_byte_mask(string.whitespace)
LETTER_MASK = make_byte_mask(string.ascii_letters) | (np.arange(256) >= 128)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts; text `i` spans `bounds[i]` to `bounds[i + 1]`.

    `codes` are the words' indices into `vocabulary`, and `starts` their byte offsets in the
    concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, width: int, keep_short: bool = False) -> "Windows":
        """Hash every sliding window of `width` words within each text.

        With `keep_short`, a shorter non-empty text forms a single window. A window's Rabin-Karp hash
        is a polynomial of its word hashes, computed as the difference of two prefix sums so that
        the cost is independent of the width.
        """
        counts = self.counts()
        widths = (
            np.clip(counts, 1, width) if keep_short else np.full(len(counts), width)
        )
        window_counts = np.maximum(counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], window_counts)
        ends = starts + np.repeat(widths, window_counts)
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[self.codes]
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * _powers(_HASH_BASE_INVERSE, len(word_hashes)),
            out=prefix_sums[1:],
        )
        window_hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
            _HASH_BASE, len(word_hashes)
        )[ends - 1]
        return Windows(window_hashes, starts, offsets(window_counts))


@dataclass(frozen=True)
class Windows:
    """Word window hashes, with each window's first word index and each text's window offsets."""

    hashes: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers between 0 and 2^31."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(
        text_offsets, np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )


def from_byte_buffer(data: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `to_byte_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(text_offsets) - 1, pa.py_buffer(text_offsets), pa.py_buffer(data)
    )


def split(
    texts: pa.Array, word_mask: np.ndarray = NON_WHITESPACE_MASK, punctuation: str = ""
) -> TokenizedTexts:
    """Tokenize texts into runs of `word_mask` bytes; each `punctuation` character is its own word."""
    data, text_offsets = to_byte_buffer(texts)
    is_word_byte = word_mask[data]
    is_token_byte = (
        is_word_byte | make_byte_mask(punctuation)[data]
        if punctuation
        else is_word_byte
    )
    is_start = is_token_byte.copy()
    is_start[1:] &= ~(is_word_byte[1:] & is_word_byte[:-1])
    text_starts = text_offsets[text_offsets < len(data)]
    is_start[text_starts] = is_token_byte[text_starts]
    starts = np.flatnonzero(is_start)
    token_bytes = data[is_token_byte]
    words = from_byte_buffer(
        token_bytes,
        np.append(np.flatnonzero(is_start[is_token_byte]), len(token_bytes)),
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        starts.searchsorted(text_offsets),
    )
