"""Secret detection and redaction tests. All credentials here are synthetic test data."""

import base64
import hashlib
import re
from random import Random

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from venueloom.llm import queries, secret_scan
from venueloom.llm.secret_scan import find_secrets, redact_secrets

SAMPLE_KEY = "q7Zp2LmX9vRt4KbW8nYc"
SAMPLE_HEX = "3f9a1c7e5b2d8046e1f7a9c34be19d02"
SAMPLE_CODE = "def connect(self):\n    response = self.client.post(url, headers=headers, timeout=30)\n"


def scan_text(text, identifiers=secret_scan.COMMON_IDENTIFIERS):
    (spans,) = secret_scan.SecretScanner(identifiers, secret_scan.MIN_NOVELTY).scan(
        pa.array([text])
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🎉 \"API_Key\" :  'abcd.123'", [("assign", "abcd.123")]),
        (
            "password=1234567 secret\t= 12345678 toKen=".replace("K", "\u212a")
            + "a" * 9,
            [],
        ),
        (f"token={SAMPLE_HEX}", [("assign", SAMPLE_HEX), ("hex", SAMPLE_HEX)]),
        (f"{SAMPLE_HEX[1:]} x{SAMPLE_HEX}0", [("hex", f"{SAMPLE_HEX}0")]),
        ("AKIA" + "A" * 11 + " AKIA" + "A" * 12, [("access", "AKIA" + "A" * 12)]),
        (f"Authorization: Bearer {SAMPLE_KEY}", [("novel", SAMPLE_KEY)]),
        (f"key {SAMPLE_KEY}\nkey {SAMPLE_KEY}", [("novel", SAMPLE_KEY)] * 2),
        (f"credentials: >\n  {SAMPLE_KEY}", [("novel", SAMPLE_KEY)]),
        (f"postgres://app:{SAMPLE_KEY}@db.example/main", [("novel", SAMPLE_KEY)]),
        (f"https://shop.example:8080/{SAMPLE_KEY}", []),
        (f"The parcel number is {SAMPLE_KEY}", []),
        (f"We sent you the key.\n{SAMPLE_KEY} is the parcel number.", []),
        (f"{SAMPLE_CODE}key = getUserPasswordFromEnvironment()", []),
        ("key: your_api_key_here_1234567890", []),
        ("key: xxxxxxxxxxxxxxxxxxxxxxx1", []),
        ("class ZorblaxQuuxFrobnicator2:\n key = ZorblaxQuuxFrobnicator3", []),
    ],
)
def test_detects_known_formats_and_incompressible_strings(text, expected):
    assert scan_text(text) == expected


@pytest.mark.parametrize(
    ("opening", "joint"),
    [
        ("Authorization: Bearer ", "."),
        ("-----BEGIN PRIVATE KEY-----\n", "\n"),
        ("  -----BEGIN RSA PRIVATE KEY-----\r\n  ", "\r\n  "),
    ],
)
def test_detects_every_segment_of_dot_separated_or_multiline_secret(opening, joint):
    segments = [base64.b64encode(Random(n).randbytes(48)).decode() for n in range(3)]
    text = f"{opening}{joint.join(segments)}\n\nThe parcel number is {SAMPLE_KEY}"
    assert scan_text(text) == [("novel", segment) for segment in segments]


def test_flags_random_keys_but_not_compound_identifiers():
    rng = Random(1)
    keys = [base64.b64encode(rng.randbytes(15 + n % 45)).decode() for n in range(200)]
    identifiers = [
        "".join(map(str.title, rng.sample(secret_scan.COMMON_IDENTIFIERS, 4)))
        for _ in range(200)
    ]
    assert (
        sum(scan_text(f"{SAMPLE_CODE}auth({key})") == [("novel", key)] for key in keys)
        >= 198
    )
    assert (
        sum(
            bool(scan_text(f"{SAMPLE_CODE}auth({identifier})"))
            for identifier in identifiers
        )
        <= 6
    )


def test_custom_identifiers_suppress_false_positives():
    text = "auth(zbrxqWjkvtzPfmgyx)"
    assert scan_text(text) and not scan_text(text, ["zbrxq", "wjkvtz", "pfmgyx"])


def test_redacts_secrets_at_any_offset_and_preserves_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, f"{LONG_TEXT} é token=zz{SAMPLE_HEX}zz and auth {SAMPLE_KEY}."),
        ],
    )
    expected_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} é token=[SECRET] and auth [SECRET].")],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(redacted_df, expected_df)
    assert collect_sorted_tuples(find_secrets(redacted_df), "spans") == [([],)] * (
        len(EDGE_CASE_ROWS) + 1
    )


def test_empty_input_returns_no_secrets(spark):
    assert collect_rows(find_secrets(documents(spark, []))) == []


def reference_format_summary(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (
        sum(span[0] == kind for span in spans) for kind in ("assign", "access", "hex")
    )
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_report_matches_regex_reference(spark, sample, sample_texts):
    actual = [
        row[:-1] for row in collect_sorted_tuples(queries.secret_spans(spark, sample))
    ]
    assert actual == sorted(
        (doc_id, *reference_format_summary(text))
        for doc_id, text in sample_texts.items()
    )
    assert any(row[1] for row in actual)


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = documents(
        spark,
        [(1, f'🎉 Token = "{SAMPLE_HEX}"'), (2, f"secret: {SAMPLE_KEY}"), (3, None)],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted_tuples(report_df, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(["assign:2:43,hex:11:43", "assign:0:28", ""], 1)
    ]
