"""Detect credentials using known formats and a compression-based novelty score.

Identifiers and paths reuse words from the compression dictionary or the surrounding text, so they
add few compressed bytes, whereas a random key is incompressible. Strings with high novelty are
reported when they appear in a sensitive context.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches

# Formats that are always reported, by kind. Each pattern's only capture group is the secret value.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_SECRET_LENGTH = 8
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)

# A candidate starts within `KEYWORD_WINDOW_CHARS` after one of these keywords, on the same line.
SENSITIVE_WORD_PATTERN = (
    "(?i:auth|bearer|cookie|credential|key|passphrase|passw|pwd|secret|session|token)"
)
KEYWORD_WINDOW_CHARS = 40
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_~-]{16,}=*"
# Or it starts the line after a private key header or an unfinished assignment to a sensitive name.
_PRECEDING_LINE_CUE_PATTERN = rf"""(?:PRIVATE KEY-----|{SENSITIVE_WORD_PATTERN}\w*["']? *[:=][ (|>\\-]*)\r?\n[ \t"']*\Z"""
# Or it is the password in a URL, between this pattern and an @.
_URL_USER_PATTERN = r"://[^\s/:@]*:"
# Or it follows the previous candidate after this separator, as in a dotted token or wrapped key.
_SEGMENT_SEPARATOR_PATTERN = re.compile(r"[.\\]|\r?\n[ \t]*")
# Number of characters on each side of a candidate used as compression context.
CONTEXT_SIZE = 256
MIN_NOVELTY = 0.8
# Minimum compressed bytes per character for the noise baseline, based on random hex digits.
MIN_NOISE_BYTES = 0.9
# Without compressible padding, zstandard would store short inputs raw regardless of their content.
_COMPRESSION_PADDING = " " * 64

# Words that are common in identifiers, paths and placeholders, and the usual filler sequences.
COMMON_IDENTIFIERS = """
    access account action address admin application argument array attribute authentication
    authorization backend base bearer bucket buffer build builder cache callback certificate change
    changeme channel check class client cloud cluster code column command common component config
    configuration connection console constant container content context controller cookie count
    create credential current custom data database decode decrypt default delete deploy description
    development device digest directory document domain download dummy element email enabled encode
    encrypt encryption endpoint engine entry environment error event example exception expire
    expiry export factory field file filter format from function gateway generate global group
    handler hash header helper here home host http https identifier identity image import index
    info input insert install instance interface internal invalid item java javascript json key
    lambda length library limit list load local location login lookup main manager master message
    metadata method missing model module name namespace network node number object option output
    package parameter parse passphrase password path payload placeholder policy primary private
    process production profile project property provider proxy public python query random read
    redacted reference refresh region registry remote replace repository request required reset
    resolver resource response result sample schema scope search secret secure security server
    service session settings share signature signing source staging state static status storage
    store stream string system table target temporary test timeout timestamp token type update
    upload user username util valid validate validator value variable verify version with write your
    sha256 base64 oauth2 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SecretScanner:
    """Scans batches of texts for secrets, using a compression dictionary of known identifiers."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float) -> None:
        content = _interleave_complement(" ".join(identifiers).lower())
        compression_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            19, compression_dict, write_content_size=False
        )
        self._min_novelty = min_novelty

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        value_spans: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for kind, pattern in SECRET_PATTERNS.items():
            for row, text in _iter_matching_texts(pattern, texts):
                for match in re.finditer(pattern, text, re.ASCII):
                    if len(match[1]) >= MIN_SECRET_LENGTH:
                        spans[row].append(
                            Span(kind, *match.span(0 if whole_matches else 1))
                        )
                        value_spans[row].add(match.span(1))
        for row, text in _iter_matching_texts(
            f"{SENSITIVE_WORD_PATTERN}|{_URL_USER_PATTERN}", texts
        ):
            reported = value_spans[row]
            spans[row] += [
                Span(NOVEL_KIND, start, end)
                for start, end in _find_candidates(text)
                if (start, end) not in reported
                and self.novelty(text, start, end) >= self._min_novelty
            ]
        return [
            sorted(
                row_spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
            )
            for row_spans in spans
        ]

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes a span adds to its context, relative to a noise baseline.

        The baseline is the reversed span, which has the same alphabet but no known words. Copies of
        the span are removed from the context, since a repeated key would otherwise compress well.
        Capitalized and uppercase words are lowercased to match the dictionary.
        """
        candidate = text[start:end]
        context = (
            text[max(start - CONTEXT_SIZE, 0) : start] + text[end : end + CONTEXT_SIZE]
        )
        normalized_context, normalized_candidate = (
            re.sub(
                "[A-Z][a-z]{3,}|[A-Z]{3,}(?![A-Za-z0-9])",
                lambda match: match[0].lower(),
                part,
            )
            for part in (context.replace(candidate, ""), candidate)
        )
        context_bytes, forward_bytes, reversed_bytes = (
            len(
                self._compressor.compress(
                    _interleave_complement(
                        _COMPRESSION_PADDING + normalized_context + suffix
                    )
                )
            )
            for suffix in ("", normalized_candidate, normalized_candidate[::-1])
        )
        return (forward_bytes - context_bytes) / max(
            reversed_bytes - context_bytes, MIN_NOISE_BYTES * len(candidate)
        )


def _interleave_complement(text: str) -> bytes:
    """Follow each byte with its complement, so short words are long enough for zstd to match."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.column_stack([data, ~data]).tobytes()


def _iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts that match; prefiltering in Arrow is far faster than `re`."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of long strings in a sensitive context that mix case or letters and digits."""
    last_end = None
    for match in re.finditer(CANDIDATE_PATTERN, text):
        start, end = match.span()
        if re.search(r"[a-z][A-Z]|[A-Za-z]\d", match[0]):
            is_continuation = (
                last_end is not None
                and _SEGMENT_SEPARATOR_PATTERN.fullmatch(text, last_end, start)
            )
            if is_continuation or _has_sensitive_context(text, start, end):
                last_end = end
                yield start, end


def _has_sensitive_context(text: str, start: int, end: int) -> bool:
    prefix = text[max(start - KEYWORD_WINDOW_CHARS, 0) : start]
    return bool(
        re.search(SENSITIVE_WORD_PATTERN, prefix.rpartition("\n")[2])
        or re.search(_PRECEDING_LINE_CUE_PATTERN, prefix)
        or (text.startswith("@", end) and re.search(rf"{_URL_USER_PATTERN}\Z", prefix))
    )


def find_secrets(
    docs_df: DataFrame,
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `spans` column with each secret's kind, start and exclusive end, in code points.

    Spans are sorted by start, then by `SECRET_KINDS` order, and spans of different kinds may
    overlap. Texts are scanned in full regardless of length; null or empty text has no spans.
    Duplicate rows are preserved, and an existing `spans` column is overwritten. Add
    project-specific words to `identifiers` to reduce false positives.

    An assignment's span covers its value; with `whole_matches`, it starts at the sensitive name.
    """

    def scan_batch(texts: pa.Array) -> batches.Columns:
        return {
            "spans": SecretScanner(identifiers, min_novelty).scan(texts, whole_matches)
        }

    return batches.with_computed_columns(
        docs_df, batches.valid_utf8_text(), scan_batch, SPANS_SCHEMA
    )


def redact_secrets(
    docs_df: DataFrame,
    mask: str = "[SECRET]",
    identifiers: Sequence[str] = COMMON_IDENTIFIERS,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each `find_secrets` span in `text` with `mask`, preserving all rows and columns.

    Overlapping spans are merged into one mask. Null texts and texts without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array) -> batches.Columns:
        spans = SecretScanner(identifiers, min_novelty).scan(texts)
        return {
            "text": list(map(partial(_mask_spans, mask=mask), texts.to_pylist(), spans))
        }

    redacted_df = batches.with_computed_columns(
        docs_df, batches.valid_utf8_text(), redact_batch, "text string"
    )
    return redacted_df.select(batches.columns_except(docs_df))


def _mask_spans(text: str | None, spans: Sequence[Span], mask: str) -> str | None:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
