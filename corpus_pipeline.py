"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from salescast.llm import decontamination, near_duplicates, packing, pii, quality
from salescast.llm.encoding import vocabulary_path
from salescast.llm.jobs import END_OF_DOCUMENT, PACKING_VOCABULARY
from salescast.session import build_session
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip menus, boilerplate and noise, and drop documents that fail the quality rules (e.g. null or empty text)."""
    return quality.keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id.

    Rows with a null id or no words are never treated as duplicates and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item. Null text never matches."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped; rows with no PII or null text are unchanged."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into power-of-two-length sequences. Null text yields only the end-of-document token."""
    return packing.pack(docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training sequences.

    Each stage's output is saved as a Parquet table named after the stage and read back by the next one. Tables
    are written under ``out_dir``, or by default to a new directory under ``spark.checkpoint.dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = warehouse.save_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder for each stage's table")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.out_dir).groupBy("length").count().orderBy(
        "length"
    ).show()
