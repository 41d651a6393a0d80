"""Text comparison helpers that normalise whitespace and case but preserve accents and punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    sort_array,
    split,
    trim,
    upper,
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(r"\A\s*+\z")


def normalise(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces, trim and convert to uppercase."""
    return upper(trim(regexp_replace(text, r"\s++", " ")))


def word_set(text: Column) -> Column:
    """Return the distinct words in uppercase, sorted so that equal sets produce equal arrays."""
    words = split(upper(coalesce(text, lit(""))), r"\s++")
    return sort_array(array_distinct(array_remove(words, "")))
