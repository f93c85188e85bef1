"""Document-level text statistics as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from afterclinic.llm.support.columns import WORD_PATTERN, char_count, let, words

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


def text_counts(text: Column, *names: str) -> Column:
    """Return a struct of the named `COUNTS` for a non-null text, tokenizing it only once."""

    def build_counts(tokens: Column) -> Column:
        return struct(
            *[COUNTS[name](text, tokens).cast("long").alias(name) for name in names]
        )

    return let(words(text), build_counts)


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: size(items) - size(array_distinct(items)))


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            previous, following = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (item["window"] == previous) | (item["window"] == following)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, width)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda x, i: struct(x.alias("window"), i.alias("start"))
        )
        word_count = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) == 0, 0).otherwise(word_count)

    width = lit(REPEAT_WINDOW)
    ngrams = transform(
        sequence(lit(0), size(tokens) - REPEAT_WINDOW),
        lambda start: concat_ws(
            " ", *[tokens[start + i] for i in range(REPEAT_WINDOW)]
        ),
    )
    return when(
        size(tokens) > REPEAT_WINDOW, let(ngrams, count_repeated_words)
    ).otherwise(0)


# Each count is a function of the text and its word tokens. Characters are counted as code points.
COUNTS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: size(tokens),
    "n_distinct_words": lambda text, tokens: size(array_distinct(tokens)),
    "n_repeat_words": lambda text, tokens: _words_in_repeated_windows(tokens),
    "word_chars": lambda text, tokens: length(array_join(tokens, "")),
    "n_symbols": lambda text, tokens: char_count(text, SYMBOLS),
    "n_capitals": lambda text, tokens: char_count(text, r"\p{Lu}"),
    "n_digits": lambda text, tokens: char_count(text, "0-9"),
    "n_punctuation": lambda text, tokens: char_count(text, r"\p{Punct}"),
    "n_lines": lambda text, tokens: size(_lines_with_words(text)),
    "n_dup_lines": lambda text, tokens: _count_duplicates(_lines_with_words(text)),
}
