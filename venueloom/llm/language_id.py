"""Language identification using error-correcting output codes.

Each language has a codeword of +1/-1 bits. For each bit, a naive Bayes classifier over hashed
n-grams separates the +1 languages from the -1 languages. A text is assigned the language whose
codeword has the lowest loss against its margins, with each bit weighted by its accuracy for that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches, words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Together with `NUM_BUCKETS`, this bounds the counts collected to the driver during training.
MAX_LANGUAGES = 256
AMBIGUITY_THRESHOLD = 0.8

# Weight of the all-language background distribution in each language's n-gram distribution.
_SMOOTHING = 0.02
_LETTER_PATTERN = r"\p{L}"


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for up to six, else a Hadamard code."""
    language_ids = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = np.arange(1, (1 << num_languages) // 2) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & language_ids
        )
    return 1 - 2 * (bits & 1).astype(np.int64)


class _ByteNgrams:
    """Hashed byte n-grams of the words in a batch of texts. Each distinct word counts once per text."""

    def __init__(self, texts: pa.Array) -> None:
        tokenized = words.split(pc.utf8_lower(texts), words.LETTER_MASK)
        padded = pc.binary_join_element_wise(
            " ", tokenized.vocabulary.cast(pa.string()), " ", ""
        )
        data, self._edges = words.to_byte_buffer(padded)
        self._owners, self._codes = words.distinct_pairs(
            tokenized.owners(), tokenized.codes
        )
        self._texts, self._lengths = len(texts), np.diff(self._edges)
        bytes_left = np.repeat(self._edges[1:], self._lengths) - np.arange(len(data))
        # For each n, the bucket of the n-gram at each byte; `NUM_BUCKETS` if it crosses a word boundary.
        self._buckets = []
        hashes = np.ones(len(data), np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + np.roll(data, -offset)) * np.uint32(0x9E3779B1)
            self._buckets.append(
                np.where(bytes_left > offset, hashes >> 32 - BUCKET_BITS, NUM_BUCKETS)
            )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the n-grams per bucket in the texts selected by `text_mask`."""
        frequencies = np.bincount(
            self._codes[text_mask[self._owners]], minlength=len(self._lengths)
        )
        frequencies = np.repeat(frequencies, self._lengths)
        nonzero = np.flatnonzero(frequencies)
        return sum(
            np.bincount(buckets[nonzero], frequencies[nonzero], NUM_BUCKETS + 1)
            for buckets in self._buckets
        )[:-1]

    def sums(self, lookup_table: np.ndarray) -> np.ndarray:
        """Sum the `lookup_table` rows for each text's n-grams. The table's last row must be zero."""
        sums = np.zeros((self._texts, lookup_table.shape[1]))
        for column, values in enumerate(lookup_table.T):
            byte_sums = sum(values.take(buckets) for buckets in self._buckets)
            word_sums = np.add.reduceat(byte_sums, self._edges[:-1])
            sums[:, column] = np.bincount(
                self._owners, word_sums[self._codes], self._texts
            )
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` is buckets x bits and `reliability` is languages x bits."""

    languages: Sequence[str]
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `lang_pred`, `score` (0 to 1) and `ambiguous` columns.

        The full text is used. If it is null or has no letters, or the model has no languages, the
        prediction is `und` with score 0. Ties go to the first language in sort order and are flagged
        as ambiguous. Duplicate rows are preserved.
        """
        text = batches.valid_utf8_text()
        ddl = "lang_pred string, score double, ambiguous boolean"
        return batches.with_computed_columns(
            docs, F.when(text.rlike(_LETTER_PATTERN), text), self._decode, ddl
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-bit margins (about 1 or -1 when confident) and its n-gram count."""
        lookup_table = np.zeros(
            (NUM_BUCKETS + 1, self.weights.shape[1] + 1), np.float32, order="F"
        )
        lookup_table[:-1, :-1], lookup_table[:-1, -1] = self.weights, 1
        sums = _ByteNgrams(texts).sums(lookup_table)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1:]

    def _decode(self, texts: pa.Array) -> batches.Columns:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            margins, ngram_counts = self.margins(texts.drop_null())
            weighted_codewords = zip(
                build_codewords(len(self.languages)), self.reliability
            )
            losses = np.column_stack(
                [
                    np.exp(-margins * codeword) @ bit_weights
                    for codeword, bit_weights in weighted_codewords
                ]
            )
            odds = np.exp(
                (losses.min(axis=1, keepdims=True) - losses) * np.sqrt(ngram_counts)
            )
            predictions[is_valid] = np.array(self.languages, object)[
                losses.argmin(axis=1)
            ]
            scores[is_valid] = 1 / odds.sum(axis=1)
        return {
            "lang_pred": predictions,
            "score": scores,
            "ambiguous": scores < AMBIGUITY_THRESHOLD,
        }


def fit(docs: DataFrame) -> LanguageModel:
    """Train a model on all documents whose `text` contains a letter and whose `lang` is not null."""
    labelled_df = docs.select(
        batches.valid_utf8_text().alias("text"), F.col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    languages = sorted(
        lang
        for (lang,) in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages.")
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((NUM_BUCKETS, 0)), codewords)
    language_id = F.array_position(F.lit(languages), F.col("lang")) - 1
    labelled_df = labelled_df.select("text", language_id.alias("language"))
    model = LanguageModel(
        languages,
        _fit_bit_classifiers(_count_ngrams(labelled_df, len(languages)), codewords),
        codewords,
    )
    return replace(model, reliability=_estimate_bit_reliability(labelled_df, model))


def _count_ngrams(labelled_df: DataFrame, num_languages: int) -> np.ndarray:
    ddl = "language long, bucket long, grams double"
    partial_counts_df = batches.limit_arrow_batch_size(labelled_df).mapInArrow(
        _count_partition_ngrams, ddl
    )
    totals = partial_counts_df.groupBy("language", "bucket").sum("grams").toArrow()
    counts = np.zeros((num_languages, NUM_BUCKETS))
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    return counts


def _count_partition_ngrams(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(float)
    for batch in batches.slice_text_batches(stream):
        ngrams = _ByteNgrams(batch["text"])
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            counts[language] += ngrams.counts(languages == language)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), language),
                "bucket": buckets,
                "grams": bucket_counts[buckets],
            }
        )


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return per-bit log-likelihood ratios, scaled so the closest opposing languages score 1 and -1."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = frequencies + _SMOOTHING * (frequencies.mean(axis=0) + 1 / NUM_BUCKETS)
    weights = np.zeros((NUM_BUCKETS, codewords.shape[1]), np.float32)
    for bit, is_positive in enumerate(codewords.T > 0):
        log_ratios = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        expected_scores = frequencies @ log_ratios
        min_positive = expected_scores[is_positive].min()
        max_negative = expected_scores[~is_positive].max()
        weights[:, bit] = (log_ratios - (min_positive + max_negative) / 2) / max(
            (min_positive - max_negative) / 2, 0.1
        )
    return weights


def _estimate_bit_reliability(
    labelled_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Return each bit's accuracy on each language's documents, normalized so that rows sum to 1."""

    def compute_margin_signs(texts: pa.Array) -> batches.Columns:
        return {"signs": list(np.sign(model.margins(texts)[0]))}

    signs_df = batches.with_computed_columns(
        labelled_df, F.col("text"), compute_margin_signs, "signs array<double>"
    )
    mean_signs_df = (
        signs_df.select("language", F.posexplode("signs"))
        .groupBy("language", "pos")
        .avg("col")
    )
    codewords = build_codewords(len(model.languages))
    accuracy = np.zeros(codewords.shape)
    for language, bit, mean_sign in mean_signs_df.collect():
        accuracy[language, bit] = max(
            (1 + mean_sign * codewords[language, bit]) / 2, 0.01
        )
    return accuracy / accuracy.sum(axis=1, keepdims=True)
