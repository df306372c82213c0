"""Simple, unoptimized reference parser for uploaded sheets, built on Python's csv module."""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.helpers import read_stored_rows
from venueloom.schemas import EVENT_SHEET, UPLOADS, Table

_BOOLEANS = {
    "true": True,
    "1": True,
    "yes": True,
    "false": False,
    "0": False,
    "no": False,
}


def _parse_value(text: str, sql_type: str) -> object:
    if sql_type == "string":
        return text or None
    text = text.strip(" ")
    if not text:
        return None
    if sql_type == "boolean" and text.lower() in _BOOLEANS:
        return _BOOLEANS[text.lower()]
    if sql_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        if sql_type == "int" and -(2**31) <= int(text) < 2**31:
            return int(text)
        if sql_type.startswith("decimal") and abs(Decimal(text)) < Decimal(
            "99999999999999.99995"
        ):
            return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    raise ValueError(text)


def _parse_record(
    fields: list[str], header: list[str], table: Table, needed: Sequence[str]
) -> dict:
    null_record = dict.fromkeys(table.columns)
    if set(needed) - set(header):
        return null_record | {"error": "bad_header"}
    if len(fields) != len(header):
        return null_record | {"error": "field_count"}
    raw_values = {
        name: text for name, text in zip(header, fields) if name in table.columns
    }
    try:
        parsed_values = {
            name: _parse_value(text, table.columns[name])
            for name, text in raw_values.items()
        }
    except ValueError:
        return null_record | {"error": "bad_value"}
    return null_record | table.defaults | parsed_values | {"error": None}


def read_uploads(data_dir: str, kind: str) -> list[dict]:
    """Return uploads of the given kind, ordered by upload time and file ID."""
    files = [
        file for file in read_stored_rows(data_dir, UPLOADS) if file["kind"] == kind
    ]
    return sorted(files, key=lambda file: (file["uploaded_at"], file["file_id"]))


def parse_records(
    files: list[dict],
    table: Table,
    by_position: bool = False,
    needed: Sequence[str] = (),
) -> Iterator[dict]:
    for file in files:
        buffer = io.StringIO(file["body"].removeprefix("\ufeff"), newline="")
        csv_rows = [fields for fields in csv.reader(buffer) if fields]
        for record_no, fields in enumerate(csv_rows[1:], 1):
            header = list(table.columns) if by_position else csv_rows[0]
            record_key = {"file_id": file["file_id"], "record_no": record_no}
            yield record_key | _parse_record(fields, header, table, needed)


def read_event_records(data_dir: str) -> list[dict]:
    required_columns = EVENT_SHEET.columns.keys() - {
        "hotel_name",
        "event_code",
        "event_type",
    }
    return list(
        parse_records(
            read_uploads(data_dir, "demand_events"),
            EVENT_SHEET,
            needed=list(required_columns),
        )
    )


def staged_rows(data_dir: str) -> list[dict]:
    """Return successfully parsed event records as staging rows, with one load per file."""
    uploaded_at = {
        file["file_id"]: file["uploaded_at"]
        for file in read_stored_rows(data_dir, UPLOADS)
    }
    records = [record for record in read_event_records(data_dir) if not record["error"]]
    records.sort(key=lambda record: (record["file_id"], record["record_no"]))
    return [
        row
        | {
            "row_id": n,
            "load_id": row["file_id"],
            "loaded_at": uploaded_at[row["file_id"]],
        }
        for n, row in enumerate(records)
    ]
