"""Parse and validate the JSON documents that define the chain's menu policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.functions.labels import first_matching_label, is_true
from venueloom.schemas import Table
from venueloom.session import checkpoint_to_scratch, materialize_with_stats
from venueloom.sources.sheets import FILE_COLUMNS, filter_by_kind

PACKAGE_RULES = Table(
    "package_rules",
    {
        "meal_period": "string",
        "package": "string",
        "category": "string",
        "required": "int",
        "priority": "int",
        "min_live_stations": "int",
        "max_live_stations": "int",
    },
)


def _parse_json_strict(body: Column) -> Column:
    """Parse `body` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the body in an
    array, followed by a sentinel that the body cannot contain, makes trailing content an error.
    """
    sentinel = F.md5(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def _json_type(value: Column, path: str) -> Column:
    """Return the Spark type name of the JSON value at `path`, or `VOID` if null or missing."""
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(value, path, "variant")), F.lit("VOID")
    )


def _is_valid_rule(rule: Column) -> Column:
    """Check a rule against the schema without type coercion: a cast would read "2" or 2.5 as 2."""
    is_valid = _json_type(rule, "$").startswith("OBJECT")
    for name, sql_type in PACKAGE_RULES.columns.items():
        actual_type = _json_type(rule, f"$.{name}")
        type_matches = actual_type == ("STRING" if sql_type == "string" else "BIGINT")
        is_castable = F.try_variant_get(rule, f"$.{name}", sql_type).isNotNull()
        is_valid &= (actual_type == "VOID") | (type_matches & is_castable)
    return is_valid


def read_documents(uploads: DataFrame) -> DataFrame:
    """Return one row per uploaded policy, with its `version` and typed `rules`, or an `error`."""
    document = F.col("document")
    raw_rules = F.try_variant_get(document, "$.rules", "array<variant>")
    error_conditions = {
        "not_json": document.isNull(),
        "bad_version": _json_type(document, "$.version") != "STRING",
        "bad_rules": ~is_true(F.forall(raw_rules, _is_valid_rule)),
    }
    return (
        filter_by_kind(uploads, PACKAGE_RULES.name)
        .withColumn("document", _parse_json_strict(F.col("body")))
        .select(
            *FILE_COLUMNS,
            "body",
            first_matching_label(error_conditions).alias("error"),
            F.try_variant_get(document, "$.version", "string").alias("version"),
            F.try_variant_get(
                document, "$.rules", f"array<struct<{PACKAGE_RULES.ddl}>>"
            ).alias("rules"),
        )
    )


def get_invalid_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.filter(F.col("error").isNotNull()).select(
        *FILE_COLUMNS, "error", "body"
    )


def extract_rules(documents_df: DataFrame) -> DataFrame:
    """Explode valid documents into one row per rule. `is_current` flags the latest valid upload."""
    valid_df = documents_df.filter(F.col("error").isNull())
    latest_file_id = valid_df.select(
        F.max_by("file_id", F.struct("uploaded_at", "file_id"))
    ).scalar()
    return valid_df.select(
        "file_id", "version", F.posexplode("rules").alias("index", "rule")
    ).select(
        "file_id",
        (F.col("index") + 1).alias("rule_no"),
        "version",
        (F.col("file_id") == latest_file_id).alias("is_current"),
        "rule.*",
    )


def get_current_rules(uploads: DataFrame) -> DataFrame:
    """Return the rules from the latest valid policy document."""
    documents_df = checkpoint_to_scratch(read_documents(uploads).drop("body"))
    return materialize_with_stats(extract_rules(documents_df).filter("is_current"))
