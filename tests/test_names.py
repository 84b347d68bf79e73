"""Tests for spelling suggestions, rename chains and alias groups. The misspelt names are synthetic."""

import random
import unicodedata
from collections import Counter
from datetime import datetime

import pytest

from salescast.plans import names, names_sql
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plain import edit_distance
from tests.support.tables import read_rows, write_tables


def build_raw_rows(makes):
    return [
        (make, "SUV", "2023-01", "1", None, None, None, datetime(2023, 2, 1))
        for make in makes
    ]


def compute_brute_force_suggestions(data_dir):
    def normalize(name):
        return (
            unicodedata.normalize("NFKC", name)
            .lower()
            .replace(" ", "")
            .replace("\t", "")
        )

    entries = [
        (make.strip(" "), english)
        for make, english in read_rows(data_dir, "make_translations")
        if make
    ]
    lookup = [
        (name, english) for name, english in entries if name and english is not None
    ]
    row_counts = Counter(
        (row[0] or "").strip(" ") for row in read_rows(data_dir, "raw_sales")
    )
    for name in set(row_counts) - {"", *dict(lookup)}:
        candidates = [
            (edit_distance(normalize(name), normalize(source)), source, english)
            for source, english in lookup
        ]
        distance, *entry = min(
            (match for match in candidates if match[0] <= 1), default=[None] * 3
        )
        yield name, row_counts[name], *entry, distance


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_suggestions_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        names.suggest_translations(spark, data_dir),
        compute_brute_force_suggestions(data_dir),
    )


def test_suggestions_match_brute_force_for_many_similar_names(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abAＢ𠮷\t", k=rng.randint(1, 8))) for _ in range(500)]
    lookup = [(word, f"Name {i}") for i, word in enumerate(words[:120])]
    data_dir = write_tables(
        tmp_path, raw_sales=build_raw_rows(words[100:]), make_translations=lookup
    )
    expected = list(compute_brute_force_suggestions(data_dir))
    assert {row[-1] for row in expected} == {0, 1, None}
    assert_same_rows(names.suggest_translations(spark, data_dir), expected)


def test_long_names_are_matched_without_truncation(spark, tmp_path):
    name = "ab" * 25_000
    data_dir = write_tables(
        tmp_path,
        raw_sales=build_raw_rows([name + "c", name + "cc"]),
        make_translations=[(name, "Long")],
    )
    suggestions_df = names.suggest_translations(spark, data_dir).select(
        "suggested_make", "distance"
    )
    assert_same_rows(suggestions_df, [("Long", 1), (None, None)])


def test_renames_and_aliases_handle_long_chains_large_cycles_and_hubs(spark, tmp_path):
    rng = random.Random(2)
    labels = [f"N{i}" for i in rng.sample(range(10_000), 900)]
    chain = labels[:300]
    cycle = labels[300:364]
    spokes = labels[364:700]
    random_nodes = labels[700:]
    lookup = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((spoke, chain[150]) for spoke in spokes),
    ]
    lookup += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(170)]
    data_dir = write_tables(
        tmp_path, raw_sales=build_raw_rows(labels[::7]), make_translations=lookup
    )
    assert_matches_sql(
        names.resolve_rename_chains(spark, data_dir), names_sql.FINAL_NAMES, data_dir
    )
    assert_matches_sql(
        names.make_alias_groups(spark, data_dir), names_sql.ALIAS_GROUPS, data_dir
    )
