"""Exact edit-distance matching of misspelt event names and hotel codes, without a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venueloom.functions.dates import date_bucket, overlapping_date_buckets
from venueloom.functions.text import trim_to_null, normalize_code, normalize_name
from venueloom.operators.hot_keys import (
    composite_group_key,
    salted_join,
    join_aggregated,
)
from venueloom.operators.reports import union_all
from venueloom.session import checkpoint_to_scratch, materialize_with_stats

# Buckets with more strings than this are split further instead of being compared pairwise.
BUCKET_LIMIT = 128


def _common_prefix_length(text: Column) -> Column:
    """Aggregate a group of equal-length strings to the length of their common prefix."""
    min_chars, max_chars = (F.split(agg_func(text), "") for agg_func in (F.min, F.max))
    char_matches = F.zip_with(min_chars, max_chars, lambda x, y: x == y)
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def _profile_hot_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Profile the strings of each `length` in every hot bucket.

    `head` is the common prefix length and `varying` is the length of the span between the common
    prefix and suffix. Strings that vary in at most `max_edits` positions all match each other, so
    they do not count towards the bucket limit.
    """
    remainder, length = F.col("rest"), F.col("length")
    large_buckets = df.groupBy("bucket").count().filter(F.col("count") > BUCKET_LIMIT)
    splittable_count = F.sum(F.when(F.col("varying") > max_edits, F.col("texts")))
    return (
        join_aggregated(df, large_buckets, ["bucket"], "left_semi")
        .groupBy(
            composite_group_key("bucket", F.length(remainder).alias("length")).alias(
                "shape"
            )
        )
        .agg(
            F.count("*").alias("texts"),
            _common_prefix_length(remainder).alias("head"),
            _common_prefix_length(F.reverse(remainder)).alias("tail"),
        )
        .select("shape.*", "texts", "head", "tail")
        .withColumn(
            "varying", F.greatest(length - F.col("head") - F.col("tail"), F.lit(0))
        )
        .withColumn("crowd", splittable_count.over(Window.partitionBy("bucket")))
        .filter(F.col("crowd") > BUCKET_LIMIT)
        .select("bucket", "length", "head", "varying")
    )


def _split_buckets(
    df: DataFrame, profiles: DataFrame, splits: list[list[int]], num_segments: int
) -> DataFrame:
    """Assign each row to one new bucket per split, keyed by the segment removed from `rest`.

    Each split holds a segment index, the string's length minus the profiled length, and the
    segment's position shift. Segments divide the varying span evenly, so each one is selective.
    """
    segment_index, length_diff, shift = (F.col("cut")[index] for index in range(3))
    remainder, length = F.col("rest"), F.col("length")

    def segment_boundary(position: Column) -> Column:
        offset = F.col("head") + F.floor(
            position * F.col("varying") / num_segments
        ).cast("int")
        return (
            F.when(position == 0, 0)
            .when(position == num_segments, length)
            .otherwise(offset)
            + shift
        )

    begin, end = F.col("begin"), F.col("end")
    segment = F.substr(remainder, begin + 1, end - begin)
    return checkpoint_to_scratch(
        df.join(profiles, "bucket")
        .filter((F.length(remainder) - length).between(0, num_segments - 1))
        .withColumn("cut", F.explode(F.lit(splits)))
        .withColumns(
            {
                "begin": segment_boundary(segment_index),
                "end": segment_boundary(segment_index + 1),
            }
        )
        .filter(
            (F.length(remainder) == length + length_diff)
            & (begin >= 0)
            & (end <= F.length(remainder))
        )
        .select(
            F.xxhash64("bucket", length, segment_index, segment).alias("bucket"),
            F.concat(F.left(remainder, begin), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
            "entry",
        )
    )


def generate_candidate_pairs(
    shorter: DataFrame, longer: DataFrame, max_edits: int
) -> DataFrame:
    """Return a superset of the entry pairs that share a `bucket` and are within `max_edits`.

    Both inputs have a `bucket`, an `entry` and its string as `rest`. A matching pair is guaranteed
    to appear, possibly more than once, if its `shorter` string is no longer than its `longer` one.

    If a string is split into `max_edits + 1` segments, at least one appears unchanged and at nearly
    the same position in any match, and the remainders stay within the same edit distance (Li, Deng,
    Wang and Feng, "Pass-Join", 2011). Hot buckets are repeatedly split on these segments until they
    are small or their strings vary in so few positions that they all match.
    """
    num_segments = max_edits + 1
    index_splits = [[segment_index, 0, 0] for segment_index in range(num_segments)]
    probe_splits = [
        [segment_index, length_diff, shift]
        for segment_index in range(num_segments)
        for length_diff in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]

    def join_on_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
        left = left.select("bucket", F.col("entry").alias("shorter"))
        right = right.select("bucket", F.col("entry").alias("longer"))
        return salted_join(left, right, ["bucket"])

    candidate_dfs = []
    while not (
        profiles := materialize_with_stats(_profile_hot_buckets(shorter, max_edits))
    ).isEmpty():
        cold_sides = (
            side.join(profiles, "bucket", "left_anti") for side in (shorter, longer)
        )
        candidate_dfs.append(join_on_bucket(*cold_sides))
        shorter = _split_buckets(shorter, profiles, index_splits, num_segments)
        longer = _split_buckets(longer, profiles, probe_splits, num_segments)
    return union_all([*candidate_dfs, join_on_bucket(shorter, longer)]).drop("bucket")


def _find_similar_spellings(
    spellings: DataFrame, max_days: int, max_edits: int
) -> DataFrame:
    """Return same-hotel spelling pairs with similar names and start dates, including self-pairs."""
    start = F.col("entry.start_date")
    bucket_width = 2 * max_days + 1

    def assign_buckets(date_bucket_id: Column) -> DataFrame:
        return spellings.withColumn("span", date_bucket_id).select(
            F.xxhash64("entry.hotel_id", "span").alias("bucket"),
            F.col("entry.name").alias("rest"),
            "entry",
        )

    nearby_buckets = overlapping_date_buckets(
        F.date_sub(start, max_days), F.date_add(start, max_days), bucket_width
    )
    candidates = generate_candidate_pairs(
        assign_buckets(date_bucket(start, bucket_width)),
        assign_buckets(F.explode(nearby_buckets)),
        max_edits,
    )
    return (
        candidates.filter(F.col("shorter") <= F.col("longer"))
        .filter(F.col("shorter.hotel_id") == F.col("longer.hotel_id"))
        .withColumn(
            "days_apart", F.abs(F.datediff("shorter.start_date", "longer.start_date"))
        )
        .filter(F.col("days_apart") <= max_days)
        .withColumn(
            "name_distance", F.levenshtein("shorter.name", "longer.name", max_edits)
        )
        .filter(F.col("name_distance") >= 0)
        .distinct()
    )


def near_duplicate_events(
    events: DataFrame, max_days: int = 3, max_edits: int = 2
) -> DataFrame:
    """Return same-hotel event pairs with similar names and start dates, excluding exact duplicates.

    Distinct spellings are compared first and then joined back to events, so a large group of exact
    duplicates is never paired with itself. Each of these joins is salted to handle skew.
    """
    name = normalize_name("event_name")
    spelling = F.struct(
        "hotel_id", F.length(name).alias("length"), name.alias("name"), "start_date"
    )
    named_events = events.filter(F.col("hotel_id").isNotNull() & (name != "")).select(
        spelling.alias("entry"),
        F.struct("event_name", "end_date").alias("wording"),
        "id",
    )
    other_events = named_events.toDF("longer", "other_wording", "other_id")
    spellings_differ = F.col("shorter") != F.col("longer")
    similar_pairs = _find_similar_spellings(
        named_events.select("entry").distinct(), max_days, max_edits
    )
    variant_pairs = salted_join(
        similar_pairs, other_events.drop("other_id").distinct(), ["longer"]
    )
    left_matches = salted_join(
        variant_pairs, named_events.withColumnRenamed("entry", "shorter"), ["shorter"]
    )
    left_matches = checkpoint_to_scratch(
        left_matches.filter(
            spellings_differ | (F.col("wording") < F.col("other_wording"))
        )
    )
    return salted_join(
        left_matches, other_events, ["longer", "other_wording"], deal_left=True
    ).select(
        F.col("shorter.hotel_id").alias("hotel_id"),
        F.least("id", "other_id").alias("event_id_a"),
        F.greatest("id", "other_id").alias("event_id_b"),
        "name_distance",
        "days_apart",
    )


def _explode_deletion_variants(df: DataFrame, text: str) -> DataFrame:
    """Explode each row into hashes of its `text` column and of every single-character deletion.

    Two strings within one edit of each other share at least one `deletion` hash.
    """
    deletions = F.transform(
        F.sequence(F.lit(0), F.length(text)),
        lambda prefix_length: F.xxhash64(
            F.concat(F.left(text, prefix_length), F.substr(text, prefix_length + 2))
        ),
    )
    return df.withColumn("deletion", F.explode(F.array_distinct(deletions)))


def suggest_hotel_codes(staged: DataFrame, hotels: DataFrame) -> DataFrame:
    """Suggest the closest hotel code within one edit, if any, for each unknown staged code."""
    unknown_codes = (
        staged.groupBy(trim_to_null("hotel_code").alias("unknown_code"))
        .agg(F.count("*").alias("staged_rows"))
        .filter(F.col("unknown_code").isNotNull())
        .join(hotels, F.col("unknown_code") == F.col("code"), "left_anti")
        .withColumn("typed", normalize_code("unknown_code"))
    )
    known_codes = hotels.groupBy(normalize_code("code").alias("known")).agg(
        F.min("code").alias("code"), F.count("*").alias("hotels")
    )
    max_code_length = hotels.select(F.max(F.length(normalize_code("code")))).scalar()
    matchable_codes = unknown_codes.filter(F.length("typed") <= max_code_length + 1)
    suggestion = F.struct("suggested_code", "distance", "candidates")
    best_matches = (
        _explode_deletion_variants(matchable_codes, "typed")
        .join(_explode_deletion_variants(known_codes, "known"), "deletion")
        .select(
            "typed", "code", "hotels", F.levenshtein("typed", "known").alias("distance")
        )
        .filter(F.col("distance") <= 1)
        .distinct()
        .groupBy("typed", "distance")
        .agg(F.min("code").alias("suggested_code"), F.sum("hotels").alias("candidates"))
        .groupBy("typed")
        .agg(F.min_by(suggestion, "distance").alias("best"))
    )
    suggestions = unknown_codes.join(best_matches, "typed", "left").select(
        "unknown_code", "staged_rows", "best.*"
    )
    return suggestions.fillna(0, ["candidates"])
