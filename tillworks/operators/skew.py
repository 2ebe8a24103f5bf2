"""Estimate input sizes and detect hot keys that cause data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, xxhash64

from tillworks.session import shuffle_partitions

# Approximate amount of input to sample for hot key detection.
SAMPLE_BYTES = 4 << 20
# Keys with fewer rows than this are rarely worth splitting.
MIN_HOT_ROWS = 10_000
# Bounds on the number of keys tracked by Spark's frequent-items sketch.
MIN_TRACKED, MAX_TRACKED = 10_000, 1_000_000
# Sample counts below this are too noisy to indicate skew.
MIN_SAMPLE_OCCURRENCES = 10


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of a DataFrame's sources, without triggering a Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input fits the broadcast threshold, making it cheap even for a single task."""
    return input_bytes(rows) <= _broadcast_limit(rows.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` fits the broadcast threshold, without triggering a job."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _broadcast_limit(df.sparkSession)


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Return a predicate matching hot keys, or None if there are none.

    A key, including null, is hot if it would fill more than half an average shuffle partition. Detection uses a
    frequent-items sketch over a sample. Callers use the predicate only to route rows, so a misclassified key
    affects performance but never correctness. ``min_rows`` overrides ``MIN_HOT_ROWS``.
    """
    key_hash = xxhash64(*keys)
    (hashes,) = _hot_hashes(rows, [key_hash], min_rows or MIN_HOT_ROWS)
    return key_hash.isin(hashes) if hashes else None


@dataclass(frozen=True)
class HotValues:
    """Hot values for several columns of a table, detected lazily in a single scan."""

    table: DataFrame
    columns: Sequence[str]

    def test(self, name: str) -> Column | None:
        """Return a hot key predicate for the column ``name``, like ``build_hot_key_predicate``.

        If ``name`` is not in ``columns``, it is matched against the hot values of all tracked columns.
        """
        hashes = self._hashes.get(
            name, list(chain.from_iterable(self._hashes.values()))
        )
        return xxhash64(name).isin(hashes) if hashes else None

    @cached_property
    def _hashes(self) -> dict[str, list[int]]:
        return dict(
            zip(
                self.columns,
                _hot_hashes(
                    self.table, list(map(xxhash64, self.columns)), MIN_HOT_ROWS
                ),
            )
        )


def _hot_hashes(
    rows: DataFrame, hashes: Sequence[Column], min_rows: int
) -> list[list[int]]:
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    sketch_size = min(max(10 * max_hot_keys, MIN_TRACKED), MAX_TRACKED)
    fraction = min(1.0, max(SAMPLE_BYTES / max(input_bytes(rows), 1), 1e-6))
    top_k_exprs = [
        call_function(
            "approx_top_k",
            key_hash,
            lit(min(max_hot_keys, sketch_size)),
            lit(sketch_size),
        )
        for key_hash in hashes
    ]
    sample_count, *candidates = (
        rows.sample(fraction, seed=0).agg(F.count("*"), *top_k_exprs).first()
    )
    threshold = max(
        sample_count / max_hot_keys, min_rows * fraction, MIN_SAMPLE_OCCURRENCES
    )
    return [
        [value for value, count in value_counts if count > threshold]
        for value_counts in candidates
    ]


def _broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
