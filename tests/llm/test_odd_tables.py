"""Tests shared by the document operators: empty input, column name collisions and physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from salescast.llm import jobs, licenses
from salescast.llm.decontamination import find_contamination
from salescast.llm.encoding import vocabulary_path
from salescast.llm.near_duplicates import near_duplicate_groups
from salescast.llm.packing import pack
from salescast.llm.pii import find_personal_data, redact
from salescast.llm.quality import assess, keep_clean
from salescast.llm.repeats import remove_repeats
from salescast.llm.token_counts import count_tokens
from tests.llm import corpus
from tests.support.compare import assert_same_rows, get_executed_plan

OPERATORS = {
    "packing": lambda docs_df: pack(
        docs_df, vocabulary_path(jobs.PACKING_VOCABULARY), 2
    ),
    "personal_data": find_personal_data,
    "licenses": licenses.scan_licenses,
    "quality": assess,
    "token_counts": lambda docs_df: count_tokens(
        docs_df, vocabulary_path(jobs.COUNTING_VOCABULARY)
    ),
    "repeats": remove_repeats,
    "near_duplicates": near_duplicate_groups,
    "contamination": lambda docs_df: find_contamination(
        docs_df, docs_df.sparkSession.sql("SELECT 1 item_id, 'two words' text")
    ),
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "chunk",
    "words",
    "digest",
    "other",
    "count",
    "_0",
    "_source",
    "_hits",
    "_words",
    "odd.name",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_column_name_collisions_and_empty_input(spark, name):
    docs_df = corpus.create_documents_df(
        spark,
        corpus.with_ids(
            [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(1), corpus.generate_text(1)]
        ),
    )
    result_df = OPERATORS[name](docs_df)
    colliding_columns = {
        column: F.lit("clash")
        for column in [*result_df.columns, *INTERNAL_COLUMN_NAMES]
        if column not in docs_df.columns
    }
    assert_same_rows(
        OPERATORS[name](docs_df.withColumns(colliding_columns)).select(
            result_df.columns
        ),
        result_df,
    )

    empty_result_df = OPERATORS[name](corpus.create_documents_df(spark, []))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


@pytest.mark.parametrize("edit", [keep_clean, redact])
def test_edit_updates_n_chars_only_when_it_is_a_count(spark, edit):
    # The email address is synthetic.
    texts = [
        corpus.generate_text(1),
        f"{corpus.generate_text(2)} Mail kim@post.example now.\nAll rights reserved.",
    ]
    docs_df = corpus.create_documents_df(spark, corpus.with_ids(texts))
    edited_rows = sorted(
        edit(docs_df.withColumn("n_chars", F.length("text"))).collect()
    )
    assert [row.text == text for row, text in zip(edited_rows, texts)] == [True, False]
    assert all(row.n_chars == len(row.text) for row in edited_rows)
    for non_count_value in ("unknown", [1, 2]):
        assert [
            row.n_chars
            for row in edit(
                docs_df.withColumn("n_chars", F.lit(non_count_value))
            ).collect()
        ] == [non_count_value] * 2


@pytest.mark.parametrize("name", ["quality", "licenses"])
def test_native_operators_use_no_python_udfs(spark, tiny_dir, monkeypatch, name):
    monkeypatch.setattr(licenses, "materialize_as_table", lambda df: df)
    plan = get_executed_plan(
        OPERATORS[name](spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


@pytest.mark.parametrize(
    "name", ["quality", "personal_data", "token_counts", "contamination"]
)
def test_per_document_operators_do_not_shuffle(spark, tiny_dir, name):
    assert "Exchange" not in get_executed_plan(
        OPERATORS[name](spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
