"""Document-level text counts and ratios as built-in expressions. Spark prunes any that are unused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.columns import let, text_or_empty, with_derived_columns, words

WINDOW_WORDS = 5

# The (numerator, denominator) columns of each ratio.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_word_lines"),
    "dup_line_share": ("n_dup_lines", "n_word_lines"),
}
# The regex for each character count column.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_stops": "[.!?]",
    "n_upper": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts and ``RATIOS`` for each ``text``. A ratio is 0 when its denominator is 0.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a five-word window that
    occurs more than once in the text. Null and empty texts have all counts 0, and the cost is O(n log n) for n words.
    All rows are preserved, and output columns overwrite input columns of the same name.
    """
    docs_with_counts = with_derived_columns(
        with_derived_columns(docs, words(text_or_empty()), _word_counts),
        _non_blank_lines(),
        _line_counts,
    )
    char_counts = {
        name: F.regexp_count(text_or_empty(), F.lit(pattern)).cast("long")
        for name, pattern in _CHARACTER_PATTERNS.items()
    }
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return docs_with_counts.withColumns(char_counts).withColumns(ratios)


def _word_counts(all_words: Column) -> dict[str, Column]:
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.array_join(all_words, "")),
        "n_distinct_words": F.size(F.array_distinct(all_words)),
        "n_repeat_words": let(all_words, _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _non_blank_lines() -> Column:
    return F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )


def _line_counts(lines: Column) -> dict[str, Column]:
    n_lines = F.size(lines).cast("long")
    return {
        "n_word_lines": n_lines,
        "n_dup_lines": n_lines - F.size(F.array_distinct(lines)),
    }


def _count_repeated_words(all_words: Column) -> Column:
    """Count words in repeated windows, skipping the sort in the common case where all window hashes are distinct."""

    def get_window(start: Column) -> Column:
        return F.slice(all_words, start, WINDOW_WORDS)

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.array_join(get_window(start), " ").alias("text"), start.alias("start")
        )

    n_windows = F.size(all_words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)
    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_window(start)))
        )
    )
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window_struct)), _repeated_window_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(n_hashes == n_windows, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of windows that equal an adjacent window in the sorted array."""

    def is_repeated(window: Column, index: Column) -> Column:
        return window["text"].isin(
            F.get(ordered, index - 1)["text"], F.get(ordered, index + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, excluding each window's overlap with the previous one."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)
