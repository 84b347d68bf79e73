"""Column expressions for text normalisation and word extraction."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word delimited by ASCII whitespace, including its punctuation.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A word in lower-cased text, excluding punctuation: digits, a to z and all non-ASCII characters.
BARE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        is_ascii = F.octet_length(value) == F.length(value)
        return F.when(is_ascii, F.lower(value)).otherwise(
            F.translate(value, ascii_uppercase, ascii_lowercase)
        )

    return bind_once(text, to_lower)


def extract_words(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def word_ngrams(words: Column, size: int) -> Column:
    """Return all space-joined n-grams of ``size`` words, or an empty array if there are too few words."""

    def build_ngrams(tokens: Column) -> Column:
        def build_ngram(first: Column, index: Column) -> Column:
            # Inside a lambda this is over twice as fast as joining a slice.
            return F.concat(
                first,
                *(
                    part
                    for offset in range(1, size)
                    for part in (F.lit(" "), tokens[index + offset])
                ),
            )

        return F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(0))),
            build_ngram,
        )

    return bind_once(words, build_ngrams)


def replace_text(docs: DataFrame, text: Column | str) -> DataFrame:
    """Replace the ``text`` column, and update ``n_chars`` if it exists as an int or bigint column."""
    text = F.col(text) if isinstance(text, str) else text
    is_unchanged = text == sanitize_text()
    updates = {"text": F.when(is_unchanged, F.col("text")).otherwise(text)}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(text)
        )
    return docs.withColumns(updates)


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or edits their text, and return exactly the columns of ``docs``.

    Passthrough columns are temporarily renamed so they cannot collide with columns that the transform adds.
    """
    temp_names = [
        name if name in ("doc_id", "text", "n_chars") else f"_kept{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
