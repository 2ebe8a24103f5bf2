"""Merge-on-read storage for large keyed tables, where write cost scales with the size of the change.

Each change is an immutable Parquet directory, ``changes=<first>-<last>``, committed with a single rename.
Compaction merges consecutive changes into one directory that supersedes those in its range. Superseded directories
are retained for active readers. Requires a single writer and, like streaming checkpoints, atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from tillworks.operators.joins import lookup, lookup_aggregate, filter_by_key_ranges
from tillworks.operators.skew import is_small
from tillworks.sources import files
from tillworks.sources.tables import empty_table

# Column holding the sequence number of the change that wrote each row.
CHANGE_COLUMN = "change_no"
# Compaction threshold: above this many live directories, the newest are compacted before another is added.
MAX_FOLDERS = 16

Span = tuple[int, int]
Filter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeLog:
    """A table with upsert semantics: a change's rows replace all earlier rows with the same ``keys``.

    The last key column must be an integer. Files are sorted by it, so key lookups can skip most files. If
    ``append_only`` is set, rows are never replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    append_only: bool = False

    def last_change(self) -> int:
        """Return the latest change number, or -1 if the log is empty."""
        return max((last for _, last in self._spans()), default=-1)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Commit change ``number`` (default: the next) unless the log has reached it. Only change 0 may be empty."""
        last = self.last_change()
        number = last + 1 if number is None else number
        if number > last:
            self._write(
                rows.select(
                    *self.schema.names, lit(number).cast("long").alias(CHANGE_COLUMN)
                ),
                (number, number),
            )

    def change(self, number: int) -> DataFrame:
        """Return the rows written by a change, excluding any since dropped by compaction."""
        spans = [
            (first, last)
            for first, last in self._live_spans()
            if first <= number <= last
        ]
        return self._read(spans).filter(col(CHANGE_COLUMN) == number)

    def current(self) -> DataFrame:
        """Return the current snapshot. The oldest directory, which holds most of the data, is scanned only once."""
        return self._current(self._live_spans())

    def current_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``keys_df``, scanning only the relevant key ranges."""
        keys = list(self.keys)
        pruned = filter_by_key_ranges(keys_df, self._read(self._live_spans()), keys[-1])
        matched = lookup_aggregate(
            pruned, keys_df.select(*keys).distinct(), keys, "left_semi"
        )
        return (
            matched
            if self.append_only or len(self._live_spans()) < 2
            else self._unless_replaced(matched, matched, pruned)
        )

    def compact(self, keep: Filter | None = None) -> None:
        """Compact the current rows into one directory, applying the optional ``keep`` filter."""
        self._compact(self._live_spans(), keep)

    def tidy(self, keep: Filter | None = None) -> None:
        """Compact the newest directories if more than ``MAX_FOLDERS`` are live. Call this between changes.

        Compaction is size-tiered: a directory is rewritten once the newer ones together reach its size, falling back
        to the newest two. Each row is rewritten a logarithmic number of times, and a few small changes do not
        trigger a rewrite of a large table.
        """
        spans = self._live_spans()
        if len(spans) > MAX_FOLDERS:
            sizes = [files.size(self.spark, self._folder(span)) for span in spans]
            start_index = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(spans) - 2,
            )
            self._compact(spans[start_index:], keep)

    def superseded_folders(self) -> list[str]:
        """List superseded directories, which can be deleted once queries started before their compaction finish."""
        return [
            self._folder(span)
            for span in sorted(set(self._spans()) - set(self._live_spans()))
        ]

    def _compact(self, spans: list[Span], keep: Filter | None) -> None:
        if len(spans) > 1:
            rows = self._current(spans)
            self._write(keep(rows) if keep else rows, (spans[0][0], spans[-1][1]))

    def _current(self, spans: list[Span]) -> DataFrame:
        rows = self._read(spans)
        return (
            rows
            if self.append_only or len(spans) < 2
            else self._unless_replaced(rows, self._read(spans[1:]), rows)
        )

    def _unless_replaced(
        self, rows: DataFrame, updates: DataFrame, keys_from: DataFrame
    ) -> DataFrame:
        latest_changes = updates.groupBy(*self.keys).agg(
            F.max(CHANGE_COLUMN).alias("_latest")
        )
        joined = lookup(rows, latest_changes, self.keys, "left", keys_from)
        return joined.filter(col(CHANGE_COLUMN) >= zeroifnull("_latest")).select(
            *self.schema.names, CHANGE_COLUMN
        )

    def _write(self, rows: DataFrame, span: Span) -> None:
        key = self.keys[-1]
        # The row hash acts as a salt, so a hot key can be split across range partitions.
        balanced = (
            rows.hint("rebalance")
            if is_small(rows)
            else rows.repartitionByRange(key, xxhash64(*rows.columns))
        )
        # Readers ignore directories whose names start with an underscore.
        staging_dir = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        balanced.sortWithinPartitions(key).write.parquet(staging_dir)
        if (
            span[0]
            and self.spark.read.schema(rows.schema).parquet(staging_dir).isEmpty()
        ):
            file_system, staging_path = files.hadoop_path(self.spark, staging_dir)
            file_system.delete(staging_path, True)
        else:
            files.rename(self.spark, staging_dir, self._folder(span))

    def _read(self, spans: list[Span]) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, StructField(CHANGE_COLUMN, LongType())]
        ).toNullable()
        if not spans:
            return empty_table(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(*map(self._folder, spans))

    def _folder(self, span: Span) -> str:
        return f"{self.path}/changes={span[0]}-{span[1]}"

    def _spans(self) -> list[Span]:
        matches = (
            re.fullmatch(r"changes=(\d+)-(\d+)", name)
            for name in files.list_folder(self.spark, self.path)
        )
        return [(int(match[1]), int(match[2])) for match in matches if match]

    def _live_spans(self) -> list[Span]:
        """Return the change ranges not superseded by compaction, oldest first."""
        live_spans: list[Span] = []
        for first, last in sorted(self._spans(), key=lambda span: (span[0], -span[1])):
            if not live_spans or first > live_spans[-1][1]:
                live_spans.append((first, last))
        return live_spans
