"""Parse the CSV sheets that hotels upload.

Each file has its own header, but Spark's CSV reader applies one header to all files in a read.
Files are therefore split into records and fields with regular expressions, in one pass in the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.labels import any_of, first_matching_label, alias_columns
from venueloom.functions.parsing import parse_field
from venueloom.schemas import DISHES, EVENT_SHEET, EVENTS, Table

# RFC 4180. The quantifiers are possessive to avoid backtracking and recursion on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

FILE_COLUMNS = ("file_id", "file_path", "uploaded_at")

# Columns that an event sheet may omit.
OPTIONAL_EVENT_COLUMNS = ("hotel_name", "event_code", "event_type")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )


def _split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.transform(raw_fields, _unquote)


def _with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each expression exactly once.

    Predicate pushdown inlines a projection's expressions into the filter, which would reparse the
    record for every field reference. A filter on a generator's output cannot be pushed below it.
    """
    return rows.select("*", F.inline_outer(F.array(F.struct(alias_columns(columns)))))


def _split_records(files_df: DataFrame, **header_exprs: Column) -> DataFrame:
    """Explode files into one row per data record, with columns derived from the file's `header`."""
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    numbered_records = F.posexplode_outer("lines").alias("record_no", "record")
    return (
        files_df.select(
            *FILE_COLUMNS,
            F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("lines"),
        )
        .withColumn("header", _split_fields(F.get("lines", 0)))
        .withColumns(header_exprs)
        .select(*FILE_COLUMNS, *header_exprs, numbered_records)
        .filter(F.col("record_no") > 0)
        # Spread the records of a very large file across tasks before the expensive field parsing.
        .hint("rebalance", "file_id", "record_no")
        .transform(
            _with_columns_evaluated_once, {"fields": _split_fields(F.col("record"))}
        )
    )


def _parse_columns(
    records_df: DataFrame,
    table: Table,
    indexes: Sequence[Column],
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    """Parse each of the table's columns from the field at its index; -1 marks a missing column."""
    parsed_columns, parse_failures = {}, []
    for (name, sql_type), index in zip(table.columns.items(), indexes):
        raw_value = F.get("fields", index)
        parsed_columns[name] = parse_field(raw_value, sql_type)
        if name in table.defaults:
            parsed_columns[name] = F.when(index < 0, table.defaults[name]).otherwise(
                parsed_columns[name]
            )
        if sql_type != "string":
            parse_failures.append(F.col(name).isNull() & (F.trim(raw_value) != ""))
    validated_columns = [
        F.when(F.col("error").isNull(), F.col(name)).alias(name)
        for name in parsed_columns
    ]
    return (
        records_df.transform(_with_columns_evaluated_once, parsed_columns)
        .transform(
            _with_columns_evaluated_once,
            {
                "error": first_matching_label(
                    {**error_conditions, "bad_value": any_of(parse_failures)}
                )
            },
        )
        .select(*FILE_COLUMNS, "record_no", "record", "error", *validated_columns)
    )


def read_by_header(
    files_df: DataFrame, table: Table, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse sheets into typed records, matching columns by header name.

    Unknown columns are ignored and missing ones take the table's default. A record's `error` is
    `bad_header` if any of `required_columns` is missing, `field_count` if its number of fields
    differs from the header's, or `bad_value` if a field cannot be parsed. Invalid records have null
    values and keep their raw text in `record`.
    """
    column_names = F.lit(list(table.columns))
    records_df = _split_records(
        files_df,
        width=F.array_size("header"),
        indexes=F.transform(
            column_names, lambda name: F.array_position("header", name).cast("int") - 1
        ),
        lacking=F.array_except(
            F.lit(list(required_columns)).cast("array<string>"), "header"
        ),
    )
    error_conditions = {
        "bad_header": F.array_size("lacking") > 0,
        "field_count": F.array_size("fields") != F.col("width"),
    }
    return _parse_columns(
        records_df,
        table,
        [F.col("indexes")[i] for i in range(len(table.columns))],
        error_conditions,
    )


def read_by_position(files_df: DataFrame, table: Table) -> DataFrame:
    """Like `read_by_header`, but match columns by their position in the table's schema."""
    num_columns = len(table.columns)
    error_conditions = {"field_count": F.array_size("fields") != num_columns}
    return _parse_columns(
        _split_records(files_df),
        table,
        [F.lit(i) for i in range(num_columns)],
        error_conditions,
    )


def filter_by_kind(uploads: DataFrame, kind: str) -> DataFrame:
    """Return the uploaded files of one kind. A sheet's kind is the name of its target table."""
    return uploads.filter(F.col("kind") == kind)


def read_event_sheets(uploads: DataFrame) -> DataFrame:
    """Parse the records of all uploaded event sheets."""
    required_columns = [
        name for name in EVENT_SHEET.columns if name not in OPTIONAL_EVENT_COLUMNS
    ]
    return read_by_header(
        filter_by_kind(uploads, EVENTS.name), EVENT_SHEET, required_columns
    )


def read_dish_sheets(uploads: DataFrame) -> DataFrame:
    """Parse the records of all uploaded dish sheets, treating every column as optional."""
    return read_by_header(filter_by_kind(uploads, DISHES.name), DISHES)


def get_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(F.col("error").isNull())


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records with their source file and error, so a hotel can fix its sheet."""
    rejected_df = records_df.filter(F.col("error").isNotNull())
    return rejected_df.select("file_id", "file_path", "record_no", "error", "record")
