"""Column expressions for parsing CSV text.

A double quote starts a quoted section only at the beginning of a field. Within it, a doubled quote is an
escaped quote and an unpaired one closes the section. All other quotes are literal. The regexes never
backtrack, so long fields are parsed in linear time.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = (",", ";")

_QUOTED = r'(?:"[^"]*+")*+'
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"(.*+)'


def detect_separator(header_line: Column | str) -> Column:
    """Return a semicolon if the header has more semicolons than commas, otherwise a comma."""
    commas, semicolons = (F.regexp_count(header_line, F.lit(sep)) for sep in SEPARATORS)
    return F.when(semicolons > commas, ";").otherwise(",")


def dispatch_by_separator(
    build: Callable[[str], Column], separators: Sequence[str] = SEPARATORS
) -> Column:
    """Select the expression for each row's ``separator``.

    Building one expression per separator lets Spark compile each regex only once.
    """
    default, *others = separators
    return reduce(
        lambda acc, sep: F.when(F.col("separator") == sep, build(sep)).otherwise(acc),
        others,
        build(default),
    )


def split_records(text: Column | str, sep: str) -> Column:
    field = _field_pattern(sep)
    return F.regexp_extract_all(
        text, F.lit(rf"({field}(?:{_literal(sep)}{field})*+)(?:\r?\n|\z)")
    )


def split_fields(record: Column, sep: str) -> Column:
    """Split a record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(sep)), F.lit(f"({_field_pattern(sep)}){_literal(sep)}")
    )
    # Java's split has a fast path that skips the regex engine for a single escaped character.
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, _literal(sep))
    )


def has_unclosed_quote(line: Column, sep: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    escaped_sep = _literal(sep)
    return line.rlike(
        rf'\A(?:{_QUOTED}(?!")[^{escaped_sep}]*+{escaped_sep})*+{_QUOTED}"'
    )


def lowercase_header(header: Column | str) -> Column:
    """Lowercase the ASCII letters in header names for matching. Whitespace is not trimmed."""
    return F.transform(
        header,
        lambda name: F.translate(name, string.ascii_uppercase, string.ascii_lowercase),
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. A field with an unclosed quote is unchanged."""
    content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    is_quoted = field.startswith('"') & field.rlike(_QUOTED_FIELD)
    return F.when(
        is_quoted, F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    ).otherwise(field)


def _field_pattern(sep: str) -> str:
    return rf"{_QUOTED}(?:[^{_literal(sep)}\r\n]++|\r(?!\n))*+"


def _literal(sep: str) -> str:
    return sep if sep.isalnum() else "\\" + sep
