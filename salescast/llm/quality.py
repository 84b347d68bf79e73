"""Line- and document-level quality filters for web text, using only built-in Spark functions and no shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.text import (
    SPACED_WORD,
    bind_once,
    replace_text,
    sanitize_text,
    transform_preserving_columns,
    word_ngrams,
    extract_words,
)

_SYMBOL = r"[#*$%&|<>]"
# Sentence-ending punctuation in Latin, CJK, Arabic or Devanagari script.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_PUNCTUATION_RUN = r"[!?#*$%&|<>~^=+_@]{2,}"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
# Lines that contain only a link or button label.
_MENU_LABEL = (
    r"(?i)^\W*+(?:home|menu|search|login|log in|sign in|sign up|register|next|previous|next page|previous page"
    r"|back to top|skip to (?:main )?content|read more|share|print|contact us|about us)\W*+$"
)
# Boilerplate phrases from footers, banners and placeholders.
_BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|uses? cookies|accept cookies"
    r"|enable javascript|lorem ipsum|subscribe to our newsletter|follow us on|click here|add to cart"
)
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line- and document-level quality filters."""

    # A line with separators is a menu if its items have at most this many words on average.
    menu_item_words: int = 3
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    boilerplate_chars: int = 200
    # Maximum punctuation runs (such as "!!" or "###") per 100 words in a line, excluding the first run.
    mark_run_percent: int = 25
    # Maximum percentage of a document's characters that may be removed, excluding line breaks.
    lost_percent: int = 30
    min_words: int = 10
    repeat_window: int = 5
    repeat_percent: int = 20


def assess(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail the quality rules, then evaluate each document. Adds these columns:

    - ``clean_text``: the text with failed lines removed; blank lines are preserved.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: line counts by first failed rule.
    - ``lost_chars``, ``line_chars``: the number of code points in failed lines and in all lines, respectively.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier
      line), ``n_repeat_words`` (words covered by a repeated n-gram): metrics computed on the original text.
    - ``base_failed``: true if the document has too few words or too many repeated words.
    - ``kept``: true unless ``base_failed`` is true or too much text was removed.

    Null or empty text has no words and is not kept. Each row is evaluated independently, regardless of its id.
    """
    text = sanitize_text()
    # The generator blocks predicate pushdown, so downstream filters do not recompute these expressions.
    metrics_df = docs.drop(*_METRIC_COLUMNS).select(
        "*", F.inline(F.array(_compute_metrics(text, rules)))
    )
    cleaning_expr = F.inline(F.array(_clean_lines(text, rules)))
    cleaned_df = metrics_df.drop(*docs.select(cleaning_expr).columns).select(
        "*", cleaning_expr
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * n_words
    )
    within_removal_limit = 100 * F.col("lost_chars") <= rules.lost_percent * F.col(
        "line_chars"
    )
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def keep_clean(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess``, with failed lines removed and the input columns preserved."""
    return transform_preserving_columns(
        docs, lambda df: replace_text(assess(df, rules).filter("kept"), "clean_text")
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""

    def classify_line(n_words: Column) -> Column:
        n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        is_menu = bind_once(
            n_separators,
            lambda n: (n > 0) & (n_words - n <= rules.menu_item_words * (n + 1)),
        )
        has_excess_punctuation = (
            100 * (F.regexp_count(line, F.lit(_PUNCTUATION_RUN)).cast("long") - 1)
            > rules.mark_run_percent * n_words
        )
        return (
            F.when(n_words == 0, F.lit(None))
            .when(is_menu | line.rlike(_MENU_LABEL), "navigation")
            .when(
                (F.length(line) <= rules.boilerplate_chars) & line.rlike(_BOILERPLATE),
                "boilerplate",
            )
            .when(has_excess_punctuation | ~line.rlike(_SENTENCE_END), "punctuation")
        )

    return bind_once(
        F.regexp_count(line, F.lit(SPACED_WORD)).cast("long"), classify_line
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def summarize_lines(lines: Column) -> Column:
        def filter_by_failure(reason: str | None) -> Column:
            return F.filter(lines, lambda line: line["fault"].eqNullSafe(F.lit(reason)))

        def count_chars(subset: Column) -> Column:
            return F.aggregate(
                subset, F.lit(0).cast("long"), lambda acc, line: acc + line["chars"]
            )

        failure_reasons = ("navigation", "boilerplate", "punctuation")
        return F.struct(
            F.concat_ws("\n", filter_by_failure(None)["text"]).alias("clean_text"),
            *(
                F.size(filter_by_failure(reason))
                .cast("long")
                .alias(f"n_{reason}_lines")
                for reason in failure_reasons
            ),
            (count_chars(lines) - count_chars(filter_by_failure(None))).alias(
                "lost_chars"
            ),
            count_chars(lines).alias("line_chars"),
        )

    def annotate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"),
            F.length(line).alias("chars"),
            _first_failed_rule(line, rules).alias("fault"),
        )

    return bind_once(F.transform(F.split(text, "\n"), annotate_line), summarize_lines)


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            bind_once(lines_with_words, _count_duplicates),
            bind_once(
                word_ngrams(words, rules.repeat_window),
                lambda ngrams: _count_repeated_words(ngrams, rules),
            ),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return bind_once(extract_words(text, SPACED_WORD), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(ngrams: Column, rules: QualityRules) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Stop each n-gram at the next start to avoid double counting; ``least`` ignores the null after the last one.
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(rules.repeat_window)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    sorted_ngrams = F.sort_array(
        F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
    )
    return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )
