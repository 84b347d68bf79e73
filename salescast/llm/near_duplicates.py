"""Group near-duplicate documents with MinHash LSH, avoiding all-pairs comparison within a bucket.

1. Exact duplicates are linked to the copy with the smallest id and excluded from further comparison.
2. Each bucket forms a star graph: members are compared only with its hub, using their full shingle sets.
3. Two members that do not match the hub may still match each other. Where a bucket still spans several
   groups, an exact prefix filter finds the edges between them, so the star graphs lose no matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.batches import append_columns
from salescast.llm.minhash import compute_lsh_buckets
from salescast.llm.text import (
    SPACED_WORD,
    ascii_lower,
    bind_once,
    sanitize_text,
    transform_preserving_columns,
    word_ngrams,
    extract_words,
)
from salescast.operators.aliases import connected_components
from salescast.operators.joins import broadcast_if_small, lookup_join, union_all
from salescast.sources.workspace import materialize_as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the defaults, this
    false negative rate is 5 in a million at 80% similarity and under 1 in a hundred million at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if (1 - (self.min_percent / 100) ** self.rows) ** self.bands > 1e-3:
            raise ValueError(
                "These bands would miss over one similar pair in a thousand; use more, or fewer rows."
            )

    def shingles(self, text: Column) -> Column:
        """Return the distinct word n-grams of the ASCII-lowercased text. Fewer than n words form one shingle."""

        def build_shingles(words: Column) -> Column:
            is_short = F.size(words).between(1, self.shingle_words - 1)
            return F.when(is_short, F.array(F.concat_ws(" ", words))).otherwise(
                word_ngrams(words, self.shingle_words)
            )

        return F.array_distinct(
            bind_once(extract_words(ascii_lower(text), SPACED_WORD), build_shingles)
        )

    def hashed_shingles(self, text: Column) -> Column:
        return F.transform(self.shingles(text), lambda shingle: F.xxhash64(shingle))

    def is_enough(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        return 100 * overlap >= self.min_percent * (left_size - overlap + right_size)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Null or empty text has no shingles and matches nothing. Each input row produces one output row. Rows
    that share an id are treated as one document, which can match on any of its texts. A row with a null id
    matches nothing and is kept, with a null component. Other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sketches = materialize_as_table(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = materialize_as_table(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("other"), F.first("buckets").alias("buckets")
        )
    )
    exact_duplicate_edges = lookup_join(
        valid_sketches, representatives.drop("buckets"), ["digest"]
    ).select("doc_id", "other")

    members = materialize_as_table(
        _find_bucket_members(representatives.withColumnRenamed("other", "doc_id"))
    )
    # Only documents that share a bucket are still needed. That set grows with the corpus, so never broadcast it.
    candidates = materialize_as_table(
        texts.join(members.hint("merge"), "doc_id", "left_semi").distinct()
    )
    star_edges = _confirmed(_star_edges(members), candidates, similarity)
    groups = _find_connected_components(union_all(exact_duplicate_edges, star_edges))

    unresolved = materialize_as_table(
        _find_unresolved_members(members, groups, candidates, similarity)
    )
    cross_group_edges = materialize_as_table(
        _confirmed(
            _find_candidate_edges(unresolved, similarity), candidates, similarity
        )
    )
    if not cross_group_edges.isEmpty():
        groups = _find_connected_components(union_all(groups, cross_group_edges))

    component_id = F.coalesce("other", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("other").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving its columns.

    Rows are also deduplicated on id and text. Only rows with a duplicate or null id go through that step.
    """
    groups = near_duplicate_groups(docs, similarity)
    id_counts = groups.groupBy(F.col("doc_id").alias("listed_id"), "kept").count()
    flagged_ids = materialize_as_table(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("listed_id"))

    def deduplicate(df: DataFrame) -> DataFrame:
        # No aggregation relies on the partitioning of these joins, so Spark is free to split a skewed key.
        unique_id_rows = df.join(
            broadcast_if_small(flagged_ids.select("listed_id")),
            join_condition,
            "left_anti",
        )
        duplicate_id_rows = df.join(
            broadcast_if_small(flagged_ids.filter("kept").select("listed_id")),
            join_condition,
            "left_semi",
        )
        return unique_id_rows.unionByName(
            duplicate_id_rows.dropDuplicates(["doc_id", "text"])
        )

    return transform_preserving_columns(docs, deduplicate)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands, rows = similarity.bands, similarity.rows

    def sketch_batch(hash_sets: pa.Array) -> tuple[pa.Array, pa.Array]:
        return pc.list_value_length(hash_sets), compute_lsh_buckets(
            hash_sets, bands, rows
        )

    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 224)))
    hash_sets = similarity.hashed_shingles(F.col("text"))
    return append_columns(
        with_digest,
        hash_sets,
        "n_shingles long, buckets array<long>",
        sketch_batch,
        drop=["text"],
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return documents that share ``buckets`` with others, with the total size of those buckets as ``weight``."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        lookup_join(entries, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("weight"))
    )


def _star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each bucket member to the bucket's hub, giving at most one per document and band.

    The hub is the member with the highest weight. It tends to be the original that the others were copied from
    and the hub in other bands too, so most edges pass verification and many are duplicates.
    """
    entries = members.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(_max_by_weight("doc_id").alias("other"))
    edges = lookup_join(entries, hubs, ["bucket"]).select("doc_id", "other")
    return edges.filter(F.col("doc_id") != F.col("other")).distinct()


def _confirmed(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``other``) edges that meet the Jaccard threshold on actual shingles rather than hashes."""
    other_texts = texts.select(
        F.col("doc_id").alias("other"), F.col("text").alias("other_text")
    )
    pairs = lookup_join(lookup_join(edges, texts, ["doc_id"]), other_texts, ["other"])

    def is_similar(sets: Column) -> Column:
        return similarity.is_enough(
            F.size(F.array_intersect(sets[0], sets[1])),
            F.size(sets[0]),
            F.size(sets[1]),
        )

    shingle_sets = F.transform(
        F.array("text", "other_text"), lambda text: similarity.shingles(text)
    )
    return pairs.filter(bind_once(shingle_sets, is_similar)).select("doc_id", "other")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to the smallest id in its component (``other``), omitting that smallest id itself."""
    materialized_edges = materialize_as_table(edges.withColumnRenamed("doc_id", "name"))
    return connected_components(materialized_edges).withColumnRenamed("name", "doc_id")


def _find_unresolved_members(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of buckets that still span several groups, with their ``group`` and hashed ``shingles``."""
    entries = members.join(groups, "doc_id", "left").select(
        "doc_id",
        "weight",
        F.coalesce("other", "doc_id").alias("group"),
        F.explode("buckets").alias("bucket"),
    )
    multi_group_buckets = (
        entries.groupBy("bucket")
        .agg(_has_multiple_groups().alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        lookup_join(entries, multi_group_buckets, ["bucket"])
        .select("doc_id", "weight", "group")
        .distinct()
    )
    return unresolved.join(texts, "doc_id").select(
        *unresolved.columns,
        F.monotonically_increasing_id().alias("row"),
        similarity.hashed_shingles(F.col("text")).alias("shingles"),
    )


def _find_candidate_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find cross-group candidate edges that cover every similar pair, using prefix and positional filtering.

    Shingles unique to one group sort first, followed by the rest in ascending frequency. At their first common
    shingle, two similar sets must both have enough shingles remaining (``left``) to meet the threshold.
    Documents that share only a frequent passage are never paired, because its shingles sort last.
    """
    entries = members.select(
        "row",
        "doc_id",
        "group",
        "weight",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("uses"),
        _max_by_weight("group").alias("main"),
        _has_multiple_groups().alias("mixed"),
    )
    sort_key = F.struct(
        "uses", "shingle", (F.col("group") == F.col("main")).alias("in_main")
    )
    ranked_shingles = (
        lookup_join(entries, shingle_stats.filter("mixed"), ["shingle"])
        .groupBy("row", "doc_id", "group", "size")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("order"))
        .select(
            "doc_id",
            "group",
            "size",
            F.size("order").alias("mixed"),
            F.posexplode("order"),
        )
        .select(
            "doc_id",
            "group",
            "size",
            "col.shingle",
            "col.in_main",
            (F.col("mixed") - F.col("pos")).alias("left"),
        )
    )
    size, remaining = F.col("size"), F.col("left")
    prefixes = materialize_as_table(
        ranked_shingles.filter(similarity.is_enough(remaining, size, remaining))
    )

    # The smaller set of a pair needs a higher overlap, so its prefix is shorter.
    smaller = prefixes.filter(similarity.is_enough(remaining, size, size))
    # Avoid self-joining a shingle's main group, which is often a large cluster of duplicates.
    join_flags = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    larger = prefixes.select(
        "shingle",
        F.explode(join_flags).alias("in_main"),
        F.struct("doc_id", "group", "size", "left").alias("larger"),
    )
    other = F.col("larger")
    return (
        smaller.join(larger, ["shingle", "in_main"])
        .filter((F.col("group") != other["group"]) & (size <= other["size"]))
        .filter(
            similarity.is_enough(F.least(remaining, other["left"]), size, other["size"])
        )
        .select(
            F.greatest("doc_id", other["doc_id"]), F.least("doc_id", other["doc_id"])
        )
        .toDF("doc_id", "other")
        .distinct()
    )


def _max_by_weight(name: str) -> Column:
    return F.max_by(name, F.struct("weight", "doc_id"))


def _has_multiple_groups() -> Column:
    return F.min("group") != F.max("group")
