"""Substring deduplication: remove repeated passages using Rabin-Karp hashes of word windows.

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of text.
2. Each block hashes all its windows and routes every distinct hash to the counter (reducer) that
   owns it. Counters respond with one bit per hash: whether it also occurs in another block.
3. Each block merges its duplicate windows into maximal intervals and removes them.

Hashes are shuffled as packed arrays, costing eight bytes per window instead of thirty for one row
each. In a very large corpus they take several hops, through counters that deduplicate what they
forward. This keeps the arrays long and bounds skew: no counter receives a window, however common,
more than `FAN_OUT` times.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from venueloom.llm import batches, words
from venueloom.session import get_shuffle_partitions

BLOCK_BYTES = 1 << 22
FAN_OUT = 1 << 14

_REQUEST_SCHEMA = "counter long, sender long, hashes binary"
_RESPONSE_SCHEMA = "counter long, sender long, size long, seen_elsewhere binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from `text` every word in a sequence of `window` words that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows. Each input
    row is returned once with `n_words`, `n_removed` and `removed`, the maximal intervals as
    zero-based, end-exclusive word positions. These replace columns of the same names; other columns
    are preserved.

    Whitespace following an interval is removed with it; everything else is preserved byte for byte.
    Null, empty and short texts are unchanged, and long texts are never truncated or split. Windows
    are compared by 64-bit hash, so of n distinct windows a fraction of about n / 2^64 is wrongly
    removed due to collisions.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "A window has at least one word, and a sender at least two counters."
        )
    added_fields = StructType.fromDDL(_RESULT_SCHEMA)
    total_bytes = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[
        0
    ]
    num_blocks = max(
        batches.get_num_partitions(total_bytes, block_bytes),
        get_shuffle_partitions(docs.sparkSession),
    )
    hops = next(hops for hops in count(1) if fan_out**hops >= num_blocks)
    network = _ButterflyNetwork(math.ceil(num_blocks ** (1 / hops)), hops)
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(network.size))
        .cast("long")
        .alias("block"),
        F.struct(*batches.columns_except(docs, *added_fields.names)).alias("others"),
        batches.valid_utf8_text().alias("text"),
    )

    def build_requests(block: pa.Table) -> pa.Table:
        windows = words.split(block["text"].combine_chunks()).windows(window)
        return network.messages(block["block"][0].as_py(), windows.hashes, hop=1)

    responses_df = network.answers(
        blocks.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA), hop=1
    )
    output_schema = StructType([blocks.schema["others"], *added_fields])
    arrow_schema = batches.as_arrow_schema(output_schema)
    return (
        blocks.groupBy("block")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(
            lambda block, responses: _deduplicate_block(block, responses, window).cast(
                arrow_schema
            ),
            output_schema,
        )
        .select("others.*", *added_fields.names)
    )


@dataclass(frozen=True)
class _ButterflyNetwork:
    """Routes hashes between blocks and counters, whose ids have `hops` digits in the given `base`.

    Each hop replaces one more digit of the sender's id with that of the hash's destination, so equal
    hashes reach the same counter regardless of their source.
    """

    base: int
    hops: int

    @property
    def size(self) -> int:
        return self.base**self.hops

    def messages(self, sender: int, hashes: np.ndarray, hop: int) -> pa.Table:
        """Pack the sorted distinct hashes into one request row per receiving counter."""
        distinct_hashes, _ = np.unique(hashes, return_counts=True)
        destinations = ((distinct_hashes >> 32) * self.size >> 32).astype(np.int64)
        stride = self.base ** (self.hops - hop)
        counters = (
            sender
            + (destinations // stride % self.base - sender // stride % self.base)
            * stride
        )
        runs = batches.runs(counters)
        return pa.table(
            {
                "counter": counters[[run.start for run in runs]],
                "sender": np.full(len(runs), sender),
                "hashes": pa.array(
                    [distinct_hashes[run].tobytes() for run in runs], pa.binary()
                ),
            }
        )

    def answers(self, requests: DataFrame, hop: int) -> DataFrame:
        """Return the response to each request of a hop, recursively querying the next hop."""

        def forward_requests(inbox: pa.Table) -> pa.Table:
            return self.messages(
                inbox["counter"][0].as_py(), _unpack_hashes(inbox)[0], hop + 1
            )

        by_counter = requests.groupBy("counter")
        if hop == self.hops:
            return by_counter.applyInArrow(
                lambda inbox: _build_responses(inbox, None), _RESPONSE_SCHEMA
            )
        next_responses = self.answers(
            by_counter.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
        )
        return by_counter.cogroup(next_responses.groupBy("sender")).applyInArrow(
            _build_responses, _RESPONSE_SCHEMA
        )


def _unpack_hashes(inbox: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of all requests and the offsets that delimit the requests."""
    data, byte_offsets = words.to_byte_buffer(inbox["hashes"].combine_chunks())
    return data.view(np.uint64), byte_offsets // 8


def _build_responses(inbox: pa.Table, further: pa.Table | None) -> pa.Table:
    """Build a bitmap per request that flags the hashes also seen by another sender.

    `further` holds the responses from the next hop, or is None on the last hop.
    """
    hashes, request_offsets = _unpack_hashes(inbox)
    duplicate_masks = np.split(_is_repeated(hashes, further), request_offsets[1:-1])
    return pa.table(
        {
            "counter": inbox["counter"],
            "sender": inbox["sender"],
            "size": np.diff(request_offsets),
            "seen_elsewhere": [np.packbits(mask).tobytes() for mask in duplicate_masks],
        }
    )


def _deduplicate_block(block: pa.Table, responses: pa.Table, window: int) -> pa.Table:
    texts = block["text"].combine_chunks()
    tokenized = words.split(texts)
    windows = tokenized.windows(window)
    starts, ends, text_indices = _merge_windows(
        windows.first_words[_is_repeated(windows.hashes, responses)],
        window,
        tokenized.bounds,
    )
    data, text_offsets = words.to_byte_buffer(texts)
    byte_starts = tokenized.starts[starts]
    byte_counts = np.minimum(
        np.append(tokenized.starts, len(data))[ends], text_offsets[text_indices + 1]
    )
    byte_counts -= byte_starts
    segments = np.split(
        data, np.column_stack([byte_starts, byte_starts + byte_counts]).ravel()
    )
    interval_offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
    deduplicated = words.from_byte_buffer(
        np.concatenate(segments[::2]),
        text_offsets - words.offsets(byte_counts)[interval_offsets],
    )
    intervals = pa.StructArray.from_arrays(
        [
            starts - tokenized.bounds[text_indices],
            ends - tokenized.bounds[text_indices],
        ],
        ["start", "end"],
    )
    columns = {
        "others": block["others"],
        "text": pc.if_else(texts.is_valid(), deduplicated, None),
        "n_words": tokenized.counts(),
        "n_removed": np.diff(words.offsets(ends - starts)[interval_offsets]),
        "removed": pa.ListArray.from_arrays(interval_offsets, intervals),
    }
    return pa.table(columns)


def _is_repeated(hashes: np.ndarray, responses: pa.Table | None) -> np.ndarray:
    """Return a mask of the hashes that repeat locally or that `responses` flag as seen elsewhere."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    if responses is not None:
        responses = responses.sort_by("counter")
        bitmaps, byte_offsets = words.to_byte_buffer(
            responses["seen_elsewhere"].combine_chunks()
        )
        counts += np.unpackbits(bitmaps)[
            words.concat_ranges(8 * byte_offsets[:-1], responses["size"].to_numpy())
        ]
    return (counts > 1)[inverse]


def _merge_windows(
    window_starts: np.ndarray, window: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per text, returning starts, ends and text indices."""
    text_indices = bounds.searchsorted(window_starts, "right") - 1
    is_start = (np.diff(window_starts, prepend=0) > window) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    return (
        window_starts[is_start],
        window_starts[np.roll(is_start, -1)] + window,
        text_indices[is_start],
    )
