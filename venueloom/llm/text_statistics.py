"""Text quality counts and ratios, computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_COLUMNS = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "dup_line_share",
    "repeat_word_share",
    "distinct_word_share",
)


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per document with `passthrough_cols`, `COUNT_COLUMNS` and `FEATURE_COLUMNS`.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an
    earlier line, and `n_repeat_words` the words in trigrams that occur more than once, including the
    first occurrence. Null text is treated as empty, and a ratio with a zero denominator is 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!")))).alias(
            "n_exclaimed"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_distinct": F.size(F.array_distinct("words")),
        "n_lines": F.size("lines"),
    }
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "exclamations_per_word": ("n_exclaimed", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "distinct_word_share": ("n_distinct", "n_words"),
    }
    return (
        tokenized.withColumn("windows", _sorted_windows(F.col("words")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .select(
            "kept.*",
            *COUNT_COLUMNS,
            *(
                (F.col(num) / F.greatest(denom, F.lit(1))).alias(name)
                for name, (num, denom) in ratios.items()
            ),
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each window's text and position, sorted so that duplicate windows are adjacent."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )

    def build_window(first_word: Column, position: Column) -> Column:
        next_words = (words[position + offset] for offset in range(1, REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", first_word, *next_words).alias("text"),
            position.alias("place"),
        )

    return F.sort_array(F.transform(first_words, build_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window.text == prev_window.text) | (window.text == next_window.text)

    def get_positions(window: Column) -> Column:
        return F.array(*(window.place + offset for offset in range(REPEAT_WINDOW)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(windows, is_duplicate), get_positions))
        )
    )
