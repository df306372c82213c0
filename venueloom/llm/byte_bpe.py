"""Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from venueloom.llm import batches, words
from venueloom.llm.token_memo import TOKEN_IDS_TYPE, TokenCache

_PIECE_POSITION_SCHEMA = "doc_id long, piece int, start long, length long"

# A simple word: short leading whitespace, then printable ASCII or Latin, Greek or Cyrillic letters.
_SIMPLE_WORD_PATTERN = r"^[ \t\r\n]{1,16}[!-~À-ɏΑ-ΡΣ-џ]{1,64}$"
# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each single byte and merged token to its id. Ids must increase in merge order."""
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if np.any(np.diff([vocabulary[token] for token in merged_tokens]) <= 0):
        raise ValueError("The tokenizer's ids must ascend with its merges.")
    # The vocabulary encodes the space and non-printable bytes as code points starting at U+0100.
    remapped_bytes = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *merged_tokens]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }


class ByteBpeEncoder:
    """Produces the same ids as the tokenizer does on full texts, treating special tokens as text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not self._tokenizer.normalizer
        )
        if not (
            is_plain_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "The tokenizer must split unnormalized bytes at the starts of words."
            )
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _build_merge_ranks(json.loads(tokenizer_json)["model"])
        self._merger = tiktoken.Encoding(
            "ordinary words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._memo = TokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # A space or line feed starts a word unless it follows whitespace. Split only after known
        # non-whitespace characters: printable ASCII and U+00C0 to U+07FF.
        data, text_offsets = words.to_byte_buffer(texts)
        can_split = np.zeros(len(data), bool)
        can_split[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        can_split[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        return self._memo.encode(
            data, text_offsets, can_split & ((data == 0x20) | (data == 0x0A))
        )

    def _encode_words(self, uncached_words: pa.Array) -> pa.ListArray:
        """Encode words, batching simple ones into one much faster, equivalent tiktoken call."""
        is_simple = pc.match_substring_regex(
            uncached_words, _SIMPLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        data, word_offsets = words.to_byte_buffer(uncached_words.filter(is_simple))
        simple_ids = np.array(
            self._merger.encode_ordinary(data.tobytes().decode()), np.int32
        )
        token_offsets = words.offsets(self._token_bytes[simple_ids]).searchsorted(
            word_offsets
        )
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in uncached_words.filter(~is_simple).to_pylist()
        ]
        all_ids = pa.concat_arrays(
            [
                pa.array(fallback_ids, TOKEN_IDS_TYPE),
                pa.ListArray.from_arrays(token_offsets, simple_ids),
            ]
        )
        return all_ids.take(np.argsort(np.argsort(is_simple, kind="stable")))


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the token ids into pieces.

    Returns (`doc_id`, `piece`, `start`, `length`, `ids`). `ids` holds at most `capacity` token ids,
    as an array or, if `as_bytes` is true, as packed little-endian 32-bit integers.

    Only documents that exceed `capacity` are split. The first piece holds the remainder, so all
    later pieces are full. `piece` is a zero-based index and `start` is the piece's token offset in
    the document. Null or empty text yields one piece containing only `end_id`. Duplicate rows yield
    duplicate pieces, and other columns are ignored. `tokenizer_path` is only read on the driver.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    encoder = ByteBpeEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenize = partial(
        _tokenize_partition,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        as_bytes=as_bytes,
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), batches.valid_utf8_text().alias("text")
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return batches.limit_arrow_batch_size(texts_df).mapInArrow(
        tokenize, f"{_PIECE_POSITION_SCHEMA}, ids {ids_type}"
    )


def _tokenize_partition(
    stream: Iterator[pa.RecordBatch],
    encoder: ByteBpeEncoder,
    capacity: int,
    end_id: int,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_text_batches(stream):
        encoded = encoder.encode(batch["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id)
        num_full_pieces, remainders = np.divmod(np.diff(doc_offsets), capacity)
        doc_indices = np.repeat(np.arange(len(batch)), num_full_pieces + 1)
        piece_indices = words.concat_ranges(
            np.zeros_like(remainders), num_full_pieces + 1
        )
        first_lengths = remainders[doc_indices] + 1
        lengths = np.where(piece_indices == 0, first_lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_lengths + piece_indices * capacity - lengths,
                "length": lengths,
                "ids": _build_ids_column(ids, words.offsets(lengths), as_bytes),
            }
        )


def _build_ids_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids)
    return pa.array(
        [piece.tobytes() for piece in np.split(ids.astype("<u4"), offsets[1:-1])]
    )
