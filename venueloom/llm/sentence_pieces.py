"""SentencePiece encoding that distributes very large documents across tasks, and decoding.

A document is split into chunks at fixed offsets, even inside a word. The state at a boundary is the
piece that spans it. Each chunk yields a transfer matrix: the score of the best segmentation from
each entry state to each exit state. A max-plus scan over the matrices resolves all states, and each
chunk is then segmented independently between its entry and exit state. A short document is a single
chunk with no boundaries to resolve.

For a unigram model this is the Viterbi algorithm. A BPE segmentation is the only one in which every
pair of adjacent pieces encodes to itself, so for BPE a transition that violates this scores negative
infinity. In both cases the ids match those from encoding the whole text at once.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from venueloom.functions.labels import is_true, alias_columns
from venueloom.llm import batches, max_plus, words
from venueloom.llm.batches import digest
from venueloom.llm.token_memo import TOKEN_IDS_TYPE, TokenCache
from venueloom.session import get_shuffle_partitions

CHUNK_SIZE = 16_384

_SPACE_MARKER = "▁"
_WORD_START_PATTERN = re.compile(f"(?<=[^{_SPACE_MARKER}]){_SPACE_MARKER}")
# Appending these protobuf fields to a model disables its normalizer's character map, dummy prefix
# and whitespace removal, for text that is already normalized.
_NO_NORMALIZER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

_DOCUMENT_FIELD = "document struct<doc_id: long, digest: binary>"
_CHUNK_SCHEMA = f"{_DOCUMENT_FIELD}, chunk int, text string, entry int, exit int"
_MATRIX_SCHEMA = f"{_DOCUMENT_FIELD}, chunk int, starts array<int>, ends array<int>, scores array<double>"
_ENCODED_CHUNK_SCHEMA = f"{_DOCUMENT_FIELD}, chunk int, copies long, ids array<int>"


class Segmenter:
    """Applies a SentencePiece model with byte fallback to record batches within a task."""

    def __init__(self, model_proto: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model_proto, num_threads=1)
        self._plain = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZER, num_threads=1
        )
        all_ids = list(range(self._plain.vocab_size()))
        self._pieces = self._plain.id_to_piece(all_ids)
        self._scores = np.array(self._plain.get_score(all_ids))
        self._is_byte = self._plain.is_byte(all_ids)
        if not any(self._is_byte):
            raise ValueError(
                "The model must fall back on bytes for characters that it lacks."
            )
        special_masks = self._plain.is_control(all_ids), self._plain.is_unknown(all_ids)
        regular_ids = np.flatnonzero(
            ~np.any([self._is_byte, *special_masks], axis=0)
        ).tolist()
        self._ids = {self._pieces[token_id]: token_id for token_id in regular_ids}
        self._longest = max(map(len, self._ids))
        self._keeps_to_words = not any(map(_WORD_START_PATTERN.search, self._ids))
        self._is_unigram = _supports_n_best(self._plain)
        self._memo = TokenCache(
            lambda uncached: pa.array(
                self._plain.encode(uncached.to_pylist()), TOKEN_IDS_TYPE
            )
        )

    def encode_whole(self, batch: pa.RecordBatch) -> batches.Columns:
        texts = [self._whole.normalize(text) for text in batch["text"].to_pylist()]
        return {
            "document": batch["document"],
            "ids": self._segment(pa.array(texts, pa.string())),
        }

    def cut(self, batch: pa.RecordBatch, chunk_size: int) -> batches.Columns:
        """Split into normalized chunks that overlap `entry` and `exit` by the max piece length."""
        chunks = []
        for document, text in zip(
            batch["document"].to_pylist(), batch["text"].to_pylist()
        ):
            text = self._whole.normalize(text)
            num_chunks = batches.get_num_partitions(
                len(text), max(chunk_size, 4 * self._longest)
            )
            boundaries = [
                len(text) * index // num_chunks for index in range(num_chunks + 1)
            ]
            for index, (entry, exit_) in enumerate(pairwise(boundaries)):
                offset = max(entry - self._longest, 0)
                chunk_text = text[offset : exit_ + self._longest]
                chunks.append(
                    (document, index, chunk_text, entry - offset, exit_ - offset)
                )
        return dict(zip(("document", "chunk", "text", "entry", "exit"), zip(*chunks)))

    def transfer_matrices(self, batch: pa.RecordBatch) -> batches.Columns:
        chunks = (batch[name].to_pylist() for name in ("text", "entry", "exit"))
        matrices = dict(
            zip(("starts", "ends", "scores"), zip(*map(self._transfer, *chunks)))
        )
        return {"document": batch["document"], "chunk": batch["chunk"], **matrices}

    def backtrace(self, batch: pa.RecordBatch) -> batches.Columns:
        passthrough_cols = {
            name: batch[name] for name in ("document", "chunk", "copies")
        }
        return passthrough_cols | {"ids": self._segment(batch["text"])}

    def _segment(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = words.to_byte_buffer(texts)
        is_word_start = np.zeros(len(data), bool)
        if self._keeps_to_words:
            first, second, third = _SPACE_MARKER.encode()
            is_word_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return self._memo.encode(data, text_offsets, is_word_start)

    def _states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the candidate piece spans covering a boundary, or an empty span at either end."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(boundary - self._longest + 1, boundary + 1)
            for end in range(boundary + 1, start + self._longest + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def _transfer(self, text: str, entry: int, exit_: int) -> tuple[list, list, list]:
        """Return the start offsets of the entry and exit states, and the row-major score matrix."""
        entry_states = self._states(text, entry)
        exit_states = self._states(text, exit_)
        skip_from, skip_to = self._common_middle(
            text, entry + self._longest, exit_ - self._longest
        )
        cached_encode = cache(self._plain.encode)
        scores = []
        for start, inner_start in entry_states:
            for inner_end, end in exit_states:
                entry_piece = text[start:inner_start]
                exit_piece = text[inner_end:end]
                inner = text[inner_start:skip_from] + text[skip_to:inner_end]
                ids = cached_encode(inner)
                is_valid = (
                    self._is_unigram
                    or not ids
                    or self._seams_hold(entry_piece, inner, ids, exit_piece)
                )
                path = self._own_ids(entry_piece) + ids
                scores.append(self._scores[path].sum() if is_valid else -np.inf)
        return (
            [start for start, _ in entry_states],
            [start for start, _ in exit_states],
            scores,
        )

    def _common_middle(self, text: str, start: int, end: int) -> tuple[int, int]:
        """Return the span of whole words in a range, skippable as it adds equally to every path."""
        first_match = self._keeps_to_words and _WORD_START_PATTERN.search(
            text, start, end
        )
        if not first_match:
            return start, start
        return first_match.start(), len(
            text[: text.rindex(_SPACE_MARKER, start, end)].rstrip(_SPACE_MARKER)
        )

    def _own_ids(self, piece: str) -> list[int]:
        return [self._ids[piece]] if piece in self._ids else self._plain.encode(piece)

    def _seams_hold(
        self, entry_piece: str, inner: str, ids: list[int], exit_piece: str
    ) -> bool:
        head = inner[0] if self._is_byte[ids[0]] else self._pieces[ids[0]]
        tail = inner[-1] if self._is_byte[ids[-1]] else self._pieces[ids[-1]]
        return all(
            self._plain.encode(left + right)
            == self._own_ids(left) + self._own_ids(right)
            for left, right in ((entry_piece, head), (tail, exit_piece))
        )


def _supports_n_best(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def encode(docs: DataFrame, model_file: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return one row per document with `doc_id`, the `digest` of its text, and its token `ids`.

    Texts larger than `chunk_size` bytes are distributed across tasks in chunks of up to that many
    characters. Null text is treated as empty and has no ids. Duplicate rows are preserved, and other
    columns are ignored. `model_file` only needs to exist on the driver.
    """
    model_proto = Path(model_file).read_bytes()

    def map_batches(
        df: DataFrame, method: Callable[..., batches.Columns], ddl: str, *args
    ) -> DataFrame:
        schema = batches.as_arrow_schema(ddl)

        def process_partition(
            stream: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = None
            for batch in batches.slice_text_batches(stream):
                segmenter = segmenter or Segmenter(model_proto)
                yield pa.record_batch(method(segmenter, batch, *args), schema)

        return batches.limit_arrow_batch_size(df).mapInArrow(process_partition, ddl)

    text = F.coalesce(batches.valid_utf8_text(), F.lit(""))
    document = F.struct(
        alias_columns({"doc_id": F.col("doc_id").cast("long"), "digest": digest(text)})
    )
    is_large = is_true(F.octet_length(F.col("text").cast("string")) > chunk_size)
    large_docs, small_docs = (
        docs.filter(condition).select(document.alias("document"), text.alias("text"))
        for condition in (is_large, ~is_large)
    )
    encoded_small = map_batches(
        small_docs, Segmenter.encode_whole, f"{_DOCUMENT_FIELD}, ids array<int>"
    )

    chunks = map_batches(large_docs, Segmenter.cut, _CHUNK_SCHEMA, chunk_size)
    chunks = chunks.repartition(
        get_shuffle_partitions(docs.sparkSession), "document", "chunk"
    )
    chunks = chunks.groupBy(chunks.columns).agg(F.count("*").alias("copies"))
    matrices = map_batches(chunks, Segmenter.transfer_matrices, _MATRIX_SCHEMA)
    spans = matrices.groupBy("document").applyInArrow(
        _resolve_chunk_boundaries, f"{_DOCUMENT_FIELD}, chunk int, start int, end int"
    )
    span_text = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    resolved_chunks = chunks.join(spans, ["document", "chunk"], "left").withColumn(
        "text", span_text
    )
    encoded_chunks = map_batches(
        resolved_chunks, Segmenter.backtrace, _ENCODED_CHUNK_SCHEMA
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    reassembled = encoded_chunks.groupBy("document", "copies").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )
    encoded_large = reassembled.select(
        "document", "ids", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return encoded_small.union(encoded_large.select(encoded_small.columns)).select(
        "document.*", "ids"
    )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the text span each chunk must segment, given one document's transfer matrices."""
    chunks = chunks.sort_by("chunk")
    starts, ends, scores = (
        chunks[name].to_numpy() for name in ("starts", "ends", "scores")
    )
    states = max_plus.find_best_path(
        [flat.reshape(len(offsets), -1) for flat, offsets in zip(scores, starts)]
    )
    return pa.table(
        {
            "document": chunks["document"],
            "chunk": chunks["chunk"],
            "start": [offsets[state] for offsets, state in zip(starts, states)],
            "end": [offsets[state] for offsets, state in zip(ends, states[1:])],
        }
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add or replace `text` by decoding `ids`; null or empty ids give an empty string.

    This inverts `encode` up to the model's normalization. The character U+2581 becomes a space.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    # Store each id's hex-encoded bytes in a single literal, which Spark splits at planning time.
    hex_pieces = (
        _piece_to_bytes(processor, token_id).hex()
        for token_id in range(processor.vocab_size())
    )
    hex_by_id = F.split(F.lit(",".join(hex_pieces)), ",")
    hex_text = F.concat_ws("", F.transform("ids", lambda token_id: hex_by_id[token_id]))
    if processor.normalize("a").startswith(_SPACE_MARKER):
        hex_text = F.regexp_replace(hex_text, "^20", "")
    return encoded.withColumn(
        "text", F.make_valid_utf8(F.unhex(hex_text).cast("string"))
    )


def _piece_to_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    piece = processor.id_to_piece(token_id)
    if processor.is_byte(token_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_control(token_id) or processor.is_unknown(token_id):
        return processor.decode([token_id]).encode()
    return piece.replace(_SPACE_MARKER, " ").encode()
