"""Jobs that run each operator on a full table and summarize the output as auditable counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import packing, warc
from salescast.llm.decontamination import find_contamination
from salescast.llm.encoding import vocabulary_path
from salescast.llm.licenses import scan_licenses
from salescast.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from salescast.llm.pii import PATTERN_KINDS, find_personal_data
from salescast.llm.quality import assess
from salescast.llm.repeats import remove_repeats
from salescast.llm.token_counts import count_tokens
from salescast.sources.tables import read_table
from salescast.sources.workspace import new_scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as deduplicated WARC files, then read them back and list their records.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and digest
    are computed from the payload for responses, and read from the headers for revisits, which have no payload.
    """
    archive_dir = out_dir or new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_length = F.regexp_extract(
        "http_headers", "Content-Length: ([0-9]+)", 1
    ).cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``documents`` into sequences of power-of-two lengths up to 4,096, each with a CRC of its token ids."""
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
    )
    sequences = packing.bucket_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII pattern matches (counts by kind and a digest) and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    matches = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase positions and the labels of its matched phrases and notices.

    ``score`` is 1 if a phrase occurs, otherwise the highest containment of a matched notice, or 0 if none matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_matches = F.col("places")
    template_matches = F.col("matches")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(phrase_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(phrase_matches["label"]).alias("base_labels"),
        format_labels(
            F.concat(phrase_matches["label"], template_matches["label"])
        ).alias("labels"),
        F.greatest(
            (F.size(phrase_matches) > 0).cast("double"),
            F.array_max(template_matches["containment"]),
        ).alias("score"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, lines removed per rule, and whether it passes the filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    removal_cols = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )
    return assess(_read_documents(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        *removal_cols,
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; report each document's removals and a digest of the rest."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (80% Jaccard similarity on word bigrams) and whether it is kept."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with ``benchmark``: matched word count, spans and source items."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(
            F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ","
        ).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
