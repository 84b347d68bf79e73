"""Read CSV files in parallel splits, even when quoted fields contain line breaks.

A split alone does not reveal whether it starts inside quotes. However, each line either preserves the quote
state, toggles it, or resets it to a fixed value, and the same holds for a whole split. The first pass computes
each split's state transition and each file's encoding and header. Composing the transitions gives every split's
initial state, which the second pass uses to assemble lines into records locally.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions import csv_text
from salescast.operators.joins import is_broadcastable
from salescast.sources.tables import must_exist
from salescast.sources.workspace import materialize

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
_QUOTE_STATE_FIELDS = ("from_outside", "from_inside")


class CsvSplits:
    """Two-pass reader for the CSV files at a path. The first pass runs on construction.

    Encoding and separator are detected per file unless specified. Files with invalid UTF-8 fall back to Latin-1.
    The first record of each file is its header. Lines must end in LF or CRLF, and empty lines are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoding: str | None = None,
        sep: str | None = None,
    ):
        self._separators = (sep,) if sep else csv_text.SEPARATORS
        self._encoding = encoding
        self._lines = _read_lines(spark, path)
        self._splits = materialize(self._chain(self._summarize()))
        flags_df = self._splits.agg(
            *map(F.bool_or, ("has_breaks", "starts_inside", "header_breaks"))
        )
        self._has_breaks, self._records_cross_splits, self._headers_break = (
            flags_df.first()
        )

    def files(self) -> DataFrame:
        """Return each non-empty file's ``header`` (null if missing) and unclosed-quote flag, ``ends_inside``."""
        df = self._splits.filter(F.col("place") == 1).select(
            "file", "separator", "first_line", "ends_inside"
        )
        if self._headers_break:
            records_df = self._records(
                self._splits.filter(F.col("header_breaks") & ~F.col("ends_inside")), ()
            )
            headers_df = records_df.filter("is_header").select("file", "record")
            df = df.join(headers_df, "file", "left").withColumn(
                "first_line", F.coalesce("record", "first_line")
            )
        return df.select(
            "file", self._fields(F.col("first_line")).alias("header"), "ends_inside"
        )

    def records(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return data records as ``file``, ``record`` and ``fields``, with ``start`` and ``line_id`` as sort keys.

        If ``files_df`` is given, read only the files it lists and pass its other columns through to the result.
        """
        splits_df = (
            self._splits if files_df is None else self._splits.join(files_df, "file")
        )
        extra_cols = [
            name for name in splits_df.columns if name not in self._splits.columns
        ]
        records_df = self._records(splits_df, extra_cols).filter(~F.col("is_header"))
        # The generator blocks predicate pushdown, so each record is split into fields only once.
        fields = F.explode(F.array(self._fields(F.col("record"))))
        return records_df.select(
            "file", "start", "line_id", *extra_cols, "record", fields.alias("fields")
        )

    def _summarize(self) -> DataFrame:
        """Aggregate lines into one row per split, with a quote state transition for each candidate separator."""
        line, line_id = F.col("line"), F.col("line_id")

        def aggregate_transitions(end_states: Column) -> Column:
            from_outside = end_states["from_outside"]
            from_inside = end_states["from_inside"]
            return F.struct(
                F.max(F.when(from_outside == from_inside, line_id)).alias("settled_at"),
                F.collect_list(F.when(from_outside, line_id)).alias("opening_lines"),
            )

        non_empty_line_id = F.when(_is_non_empty(line), line_id)
        transitions = {
            f"effect_{i}": _line_end_quote_states(line, sep)
            for i, sep in enumerate(self._separators)
        }
        return (
            self._lines.withColumns(transitions)
            .groupBy("file", "file_size", "start")
            .agg(
                F.min(line_id).alias("first_id"),
                F.min(non_empty_line_id).alias("filled_id"),
                F.min_by(line, non_empty_line_id).alias("first_line"),
                F.sum(F.length(line) + 1).alias("bytes"),
                F.bool_and(F.is_valid_utf8(line.cast("string"))).alias("is_utf8"),
                *(
                    aggregate_transitions(F.col(name)).alias(name)
                    for name in transitions
                ),
            )
        )

    def _chain(self, splits_df: DataFrame) -> DataFrame:
        """Annotate each split with its file's dialect and the initial quote state implied by preceding splits."""
        window = Window.partitionBy("file").orderBy("start")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        file_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_utf8 = (
            F.lit(self._encoding.upper() == UTF_8)
            if self._encoding
            else F.bool_and("is_utf8").over(file_window)
        )
        # Spark always strips a BOM, but in other encodings those bytes are data. The final newline may be missing.
        has_bom = (F.col("file_size") - F.sum("bytes").over(file_window)).isin(2, 3)
        bom_prefix = F.when(has_bom & ~is_utf8, F.lit(codecs.BOM_UTF8)).otherwise(
            F.lit(b"")
        )
        file_cols = {
            "place": F.row_number().over(window),
            "header_id": F.when(
                F.count("filled_id").over(running_window) == 1, F.col("filled_id")
            ),
            "first_line": F.concat(
                bom_prefix, F.first("first_line", ignorenulls=True).over(file_window)
            ),
            "is_utf8": is_utf8,
        }
        separator = (
            csv_text.detect_separator("first_line")
            if len(self._separators) > 1
            else F.lit(self._separators[0])
        )
        effect = self._by_separator(
            lambda sep: F.col(f"effect_{self._separators.index(sep)}")
        )

        # From the last state reset onward, every line that would open a quote toggles the state.
        toggles = F.size(
            F.filter(
                effect["opening_lines"],
                lambda x: x >= F.coalesce(effect["settled_at"], F.lit(0)),
            )
        )
        total_toggles = F.sum(toggles).over(running_window)
        toggles_before_reset = F.when(
            effect["settled_at"].isNotNull(), F.col("total") - toggles
        )
        reset_offset = F.coalesce(
            F.max(toggles_before_reset).over(running_window), F.lit(0)
        )
        state_cols = {
            "starts_inside": F.lag("stops_inside", 1, False).over(window),
            "ends_inside": F.last("stops_inside").over(file_window),
            "has_breaks": F.size(effect["opening_lines"]) > 0,
            "header_breaks": self._by_separator(
                lambda sep: csv_text.has_unclosed_quote(F.col("first_line"), sep)
            ),
        }
        return (
            splits_df.withColumns(file_cols)
            .withColumn("first_line", self._decode(F.col("first_line")))
            .withColumn("separator", separator)
            .withColumn("total", total_toggles)
            .withColumn("stops_inside", (F.col("total") - reset_offset) % 2 == 1)
            .withColumns(state_cols)
            .select("file", "start", "first_id", "separator", *file_cols, *state_cols)
        )

    def _records(self, splits_df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        split_key = F.xxhash64("file", "start").alias("split")
        continued_id = F.when(F.col("starts_inside"), F.col("first_id")).alias(
            "continued_id"
        )
        plan_df = splits_df.select(
            split_key, continued_id, "header_id", "is_utf8", "separator", *extra_cols
        )
        df = self._lines.select("*", split_key)
        can_broadcast = is_broadcastable(plan_df)
        if can_broadcast:
            df = df.join(F.broadcast(plan_df), "split")
        else:
            df = (
                df.repartition("split")
                .join(plan_df.hint("merge"), "split")
                .sortWithinPartitions("line_id")
            )

        is_header, continues = (
            F.col("line_id").eqNullSafe(F.col(name))
            for name in ("header_id", "continued_id")
        )
        cols = [
            "file",
            "start",
            "line_id",
            "is_utf8",
            "separator",
            *extra_cols,
            is_header.alias("is_header"),
            "line",
        ]
        records_df = df.select(cols)
        if self._has_breaks:
            end_states = self._by_separator(
                lambda sep: _line_end_quote_states(F.col("line"), sep)
            )
            flagged_df = df.select(
                *cols, "split", continues.alias("continues"), end_states.alias("ends")
            )
            metadata_df = splits_df.select(
                split_key, "file", "start", "is_utf8", "separator", *extra_cols
            )
            fragments_df = _pieces(
                flagged_df,
                (
                    metadata_df
                    if can_broadcast and is_broadcastable(metadata_df)
                    else None
                ),
            )
            records_df = self._whole_records(fragments_df).select(records_df.columns)
        return records_df.filter(_is_non_empty(F.col("line"))).withColumn(
            "record", self._decode(F.col("line"))
        )

    def _whole_records(self, fragments_df: DataFrame) -> DataFrame:
        """Merge fragments into complete records, shuffling only those that cross a split boundary."""
        if not self._records_cross_splits:
            return fragments_df
        is_partial = F.col("continues") | F.col("is_open")
        record_number = F.count_if(~F.col("continues")).over(
            Window.partitionBy("file").orderBy("start", "line_id")
        )
        sorted_fragments = F.sort_array(
            F.collect_list(
                F.struct("start", F.col("line").cast("string").alias("line"))
            )
        )
        merged_df = (
            fragments_df.filter(is_partial)
            .withColumn("number", record_number)
            .groupBy("file", "number")
            .agg(
                F.min_by(F.struct(*fragments_df.drop("line").columns), "start").alias(
                    "first"
                ),
                F.array_join(sorted_fragments["line"], "\n")
                .cast("binary")
                .alias("line"),
            )
        )
        return fragments_df.filter(~is_partial).unionByName(
            merged_df.select("first.*", "line")
        )

    def _decode(self, line: Column) -> Column:
        """Decode a line or record to a string and strip the trailing CR, if any."""
        text = F.when(F.col("is_utf8"), line.cast("string")).otherwise(
            F.decode(line, self._encoding or LATIN_1)
        )
        return F.when(
            line.cast("string").endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)

    def _fields(self, record: Column) -> Column:
        return self._by_separator(lambda sep: csv_text.split_fields(record, sep))

    def _by_separator(self, build_expr: Callable[[str], Column]) -> Column:
        return csv_text.dispatch_by_separator(build_expr, self._separators)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as bytes, with the split's ``start`` offset and a ``line_id`` that increases within the split."""
    with must_exist(path):
        text_df = spark.read.text(path, lineSep="\n")
    lines_jdf = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").cast("binary").alias("line"),
    )._jdf
    # Split size depends on the cores currently available. Pin the scan to an RDD so both passes see the same splits.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()), spark
    )


def _is_non_empty(line: Column) -> Column:
    return ~line.isin(b"", b"\r")


def _line_end_quote_states(line: Column, sep: str) -> Column:
    """Return whether a line ends inside quotes for each initial state: outside quotes and inside quotes."""
    text = line.cast("string")
    has_quote = text.contains('"')
    return F.struct(
        (has_quote & csv_text.has_unclosed_quote(text, sep)).alias("from_outside"),
        (
            ~has_quote | csv_text.has_unclosed_quote(F.concat(F.lit('"'), text), sep)
        ).alias("from_inside"),
    )


def _pieces(lines_df: DataFrame, splits_df: DataFrame | None) -> DataFrame:
    """Concatenate lines into record fragments within each split.

    Pass ``splits_df`` only if it is small enough to broadcast. Its columns are dropped before the Python UDF and
    joined back afterwards to reduce serialization, since the file path is often longer than the line itself.
    """
    if splits_df is not None:
        return _pieces(lines_df.drop(*splits_df.drop("split").columns), None).join(
            F.broadcast(splits_df), "split"
        )
    schema = lines_df.drop("ends").withColumn("is_open", F.lit(True)).schema
    return lines_df.select("*", "ends.*").drop("ends").mapInArrow(_join_lines, schema)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble records within a split, buffering each batch's last record in case it continues in the next batch."""
    pending = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        records, last_start = _assemble_records(lines)
        yield records[:-1]
        pending = [lines[last_start:]]
    yield from (_assemble_records(lines)[0] for lines in pending)


def _assemble_records(lines: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Return the records assembled from a batch of lines and the index of the last record's first line."""
    from_outside, from_inside, continues, split_keys = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in (*_QUOTE_STATE_FIELDS, "continues", "split")
    )
    is_split_start = np.append(True, split_keys[1:] != split_keys[:-1])
    toggles = np.where(continues, from_inside, from_outside)
    total = np.cumsum(toggles)
    reset_offset = np.maximum.accumulate(
        np.where(is_split_start | (from_outside == from_inside), total - toggles, 0)
    )
    ends_in_quotes = (total - reset_offset) % 2 == 1

    offsets = np.append(
        np.flatnonzero(is_split_start | ~np.roll(ends_in_quotes, 1)), len(lines)
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines["line"]),
        pa.scalar(b"\n", lines["line"].type),
    )
    output_names = [
        name for name in lines.schema.names if name not in _QUOTE_STATE_FIELDS
    ]
    columns = {
        name: texts if name == "line" else lines[name].take(offsets[:-1])
        for name in output_names
    }
    return (
        pa.record_batch(columns | {"is_open": ends_in_quotes[offsets[1:] - 1]}),
        offsets[-2],
    )
