"""Detection and redaction of personally identifiable information (PII).

Regular expressions detect email addresses, IP addresses, card numbers and international phone numbers. A
semi-Markov CRF covers what they miss, such as local phone formats, obfuscated addresses, credentials, and
names following a title or an introduction. It scores whole candidate spans and predicts their boundaries
and entity types jointly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import islice
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm import semi_crf
from salescast.llm.batches import append_columns, lengths_to_offsets
from salescast.llm.pii_examples import generate_labelled_lines
from salescast.llm.span_features import ANCHOR, TokenizedLines
from salescast.llm.text import replace_text, sanitize_text, transform_preserving_columns

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "address", "name", "secret")

_DEFAULT_EXAMPLE_COUNT = 4000
_LINES_PER_TRAINING_BATCH = 32
_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted string"

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def find_personal_data(
    docs: DataFrame, model: semi_crf.Model | None = None
) -> DataFrame:
    """Add ``spans`` (the detected PII) and ``redacted`` (the text with spans replaced by tags like ``[EMAIL]``).

    Each span is (``kind``, ``start``, ``end``, ``by_pattern``), with offsets in code points. Spans are sorted by
    start, then in ``KINDS`` order. They include every regex match and every model prediction not contained in
    one. Overlapping spans are replaced by a single tag, taken from the first span. No shuffle is required.

    Null or empty text yields no spans. Each row is scanned in full and independently, regardless of its id.
    """
    # The weights have a fixed size of 8 MB.
    weights = docs.sparkSession.sparkContext.broadcast(tuple(model or default_model()))
    return append_columns(
        docs, sanitize_text(), _RESULT_SCHEMA, partial(_scan_texts, weights)
    )


def redact(docs: DataFrame, model: semi_crf.Model | None = None) -> DataFrame:
    """Replace PII in each document with tags, preserving all input rows and columns."""
    return transform_preserving_columns(
        docs, lambda df: replace_text(find_personal_data(df, model), "redacted")
    )


@cache
def default_model() -> semi_crf.Model:
    """Return the default model, trained deterministically on synthetic examples."""
    return _train(generate_labelled_lines(_DEFAULT_EXAMPLE_COUNT))


def fit_model(labelled_df: DataFrame, max_rows: int = 20_000) -> semi_crf.Model:
    """Train a model on rows with a single-line ``text`` and its ``spans`` of (``kind``, ``start``, ``end``).

    Up to ``max_rows`` rows are sampled by text hash and combined with the synthetic examples.
    """
    sample = (
        labelled_df.filter(F.col("text").isNotNull())
        .orderBy(F.xxhash64("text"))
        .limit(max_rows)
        .collect()
    )
    user_examples = [
        (
            row["text"],
            [(span["kind"], span["start"], span["end"]) for span in row["spans"] or ()],
        )
        for row in sample
    ]
    examples = [*user_examples, *generate_labelled_lines(_DEFAULT_EXAMPLE_COUNT)]
    return _train(
        examples[i] for i in np.random.default_rng(0).permutation(len(examples))
    )


def predict_spans(
    model: semi_crf.Model, lines: list[str]
) -> Iterator[tuple[int, str, int, int]]:
    """Yield (line index, kind, start, end) for each entity on the Viterbi path."""
    tokens = TokenizedLines(lines)
    for start, end, label in semi_crf.viterbi_decode(model, tokens.candidates()):
        yield int(tokens.lines[start]), KINDS[label], int(tokens.starts[start]), int(
            tokens.ends[end - 1]
        )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones. Runs in linear time."""
    prev_email_end = prev_domain_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        min_start = max(prev_email_end, prev_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        prev_domain_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end(), True)
            prev_email_end = domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span(), True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in found.split(".")
    )


def _is_card(found: str) -> bool:
    reversed_digits = re.sub("[ -]", "", found)[::-1]
    if not 14 <= len(reversed_digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed_digits)
        )
        % 10
        == 0
    )


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def _scan_texts(weights: Broadcast, texts: pa.Array) -> tuple[list, list]:
    """Return the spans and redacted texts. Lines not matching ``ANCHOR`` cannot contain a span and are skipped."""
    lines_by_row = pc.split_pattern(texts, "\n")
    all_lines = lines_by_row.flatten()
    row_indices = pc.list_parent_indices(lines_by_row).to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(all_lines).to_numpy() + 1)
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(all_lines, ANCHOR)
    ).to_numpy()
    lines = all_lines.take(candidate_indices).to_pylist()
    row_indices = row_indices[candidate_indices]
    offsets_in_text = (
        line_offsets[candidate_indices]
        - line_offsets[lines_by_row.offsets.to_numpy()[row_indices]]
    )

    spans_by_line = [list(find_pattern_spans(line)) for line in lines]
    for line_index, *span in predict_spans(semi_crf.Model(*weights.value), lines):
        spans_by_line[line_index].append(Span(*span, False))
    spans_by_row = [[] for _ in range(len(texts))]
    for row, offset, spans in zip(
        row_indices.tolist(), offsets_in_text.tolist(), spans_by_line
    ):
        spans_by_row[row] += [
            span._replace(start=span.start + offset, end=span.end + offset)
            for span in _reconcile_spans(spans)
        ]
    return spans_by_row, [
        _redact_spans(text, spans)
        for text, spans in zip(texts.to_pylist(), spans_by_row)
    ]


def _reconcile_spans(spans: list[Span]) -> list[Span]:
    """Drop model predictions covered by a regex match and return the remaining spans in sorted order."""
    retained, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_pattern)):
        if span.by_pattern or span.end > max_end:
            retained.append(span)
            max_end = max(max_end, span.end)
    return sorted(retained, key=lambda span: (span.start, KINDS.index(span.kind)))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _train(
    examples: Iterable[tuple[str, list[tuple[str, int, int]]]],
) -> semi_crf.Model:
    examples, training_batches = iter(examples), []
    while batch := list(islice(examples, _LINES_PER_TRAINING_BATCH)):
        tokens = TokenizedLines([line for line, _ in batch])
        if blocks := list(tokens.candidates()):
            segments = semi_crf.Segments(*map(np.concatenate, zip(*blocks)))
            gold_labels = {
                (i, start, end): KINDS.index(kind)
                for i, (_, spans) in enumerate(batch)
                for kind, start, end in spans
            }
            first_tokens = segments.starts
            last_tokens = segments.starts + segments.lengths - 1
            span_keys = zip(
                tokens.lines[first_tokens].tolist(),
                tokens.starts[first_tokens].tolist(),
                tokens.ends[last_tokens].tolist(),
            )
            labels = np.array([gold_labels.get(key, -1) for key in span_keys])
            training_batches.append(
                semi_crf.TrainingBatch(segments, tokens.first_tokens[:-1], labels)
            )
    return semi_crf.train(training_batches, len(KINDS))
