"""Word-level token cache for tokenizers that never merge across word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venueloom.llm import words

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Per-task limit on the bytes of cached words. Once full, uncached words are encoded once per batch.
MAX_CACHE_BYTES = 1 << 24


class TokenCache:
    """Memoizes a function that maps words to their token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, given `words.to_byte_buffer` output and a word-start mask."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = words.from_byte_buffer(data, word_offsets).dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        id_offsets = ids_by_word.offsets.to_numpy()
        lengths = np.diff(id_offsets)[codes]
        ids = ids_by_word.values.to_numpy()[
            words.concat_ranges(id_offsets[codes], lengths)
        ]
        return pa.ListArray.from_arrays(
            words.offsets(lengths)[word_offsets.searchsorted(text_offsets)], ids
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch's words, the smaller side, and probe with the cached ones.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(uncached)])
            if uncached
            else self._ids
        )
        if self._words.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(cache_indices)
