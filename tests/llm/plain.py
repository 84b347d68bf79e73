"""Brute-force reference implementations that follow the operators' definitions directly."""

import hashlib
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def extract_normalized_words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_pii_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
            return (
                14 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0
            )
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def compute_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def remove_duplicate_spans(rows, width=50):
    """Return (doc_id, n_bytes, removed spans, remaining bytes) for each row. Null IDs sort last."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    result = []
    for rank, doc_id, data in ranked:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def shingles(text, size):
    words = split_on_whitespace(lowercase_ascii(text))
    return set(windows(words, min(size, len(words)))) if words else set()


def find_near_duplicate_groups(rows, shingle_size):
    """Compare all pairs and return (doc_id, n_shingles, component_id, kept) for each document."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if (
            overlap
            and right_id not in groups[left_id]
            and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def measure_contamination(rows, benchmark_items, ngram_size=10):
    """Return (doc_id, n_words, n_hit, sorted item IDs) for each row."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = extract_normalized_words(text)
        for ngram in windows(words, min(ngram_size, len(words))) if words else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = (
            extract_normalized_words(text),
            set(),
            set(),
        )
        for start, ngram in (
            (start, ngram)
            for length in ngram_lengths
            for start, ngram in enumerate(windows(words, length))
        ):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return result
