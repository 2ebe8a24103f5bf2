"""Validation of incoming batches and rows against table constraints.

Results match those of a database inserting the batches sequentially, but all batches are validated together.
Most violations depend only on the batch and the stored tables. Only otherwise valid batches that conflict on a key or
unique value depend on one another, and only those are resolved in order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import cycle, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    count,
    every,
    explode,
    lit,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from tillworks.functions.columns import any_of, matching_labels
from tillworks.functions.literals import is_invalid_literal
from tillworks.functions.text import with_collation
from tillworks.operators.constraints import has_invalid_literal
from tillworks.operators.joins import lookup, lookup_aggregate, union_all
from tillworks.operators.skew import HotValues
from tillworks.schema import TableSpec
from tillworks.sources.scratch import materialize

LOADED = "loaded"
# Target rows per range partition. One task scans a partition's claims in order and holds them in memory.
RANGE_ROWS = 1_000_000
# States of a conflicting batch. If a batch spans several tasks, the highest state takes precedence.
_WON, _WAITING, _LOST = range(3)


def validate_batches(
    incoming: DataFrame,
    spec: TableSpec,
    stored: Mapping[str, DataFrame],
    collation: str | None = None,
) -> DataFrame:
    """Return one row per ``batch_id`` with its ``row_count``, an ``accepted`` flag and any rejection ``reasons``.

    ``stored`` holds the target table and its parents by name. Batches are accepted or rejected atomically in ascending
    id order, and a rejected batch's keys remain available to later ones. Unique strings compare under ``collation``.
    """
    incoming, target = _with_normalized_keys(
        spec, collation, incoming, stored[spec.name]
    )
    key_cols = [_normalized_column_name(name) for name in spec.unique]
    hot = HotValues(incoming, ["batch_id", *key_cols, *spec.foreign_keys])
    prevalidated = materialize(
        _prevalidate_batches(
            incoming,
            spec,
            _find_violations(incoming, spec, {**stored, spec.name: target}, hot),
        )
    )
    rejected_ids = prevalidated.where(size("reasons") > 0).select("batch_id")
    valid_df = lookup(incoming, rejected_ids, "batch_id", "left_anti", hot)
    # A claim is a struct with one unique column set and the rest null, so it hashes the same as that column's value.
    claims = [
        struct(*[when(lit(col == key), F.col(col)).alias(col) for col in key_cols])
        for key in key_cols
    ]
    claim = explode(array(*claims)) if len(key_cols) > 1 else F.col(key_cols[0])
    losing_ids = find_losing_batches(
        valid_df.select("batch_id", claim.alias("claim")), hot
    )
    conflict_reason = array(
        lit(f"{' or '.join(spec.unique)} taken by an earlier batch")
    )
    reasons = coalesce("clash", "reasons")
    return prevalidated.join(
        losing_ids.withColumn("clash", conflict_reason), "batch_id", "left"
    ).select(
        "batch_id",
        "row_count",
        (size(reasons) == 0).alias("accepted"),
        reasons.alias("reasons"),
    )


def validate_rows(
    incoming: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    collation: str | None = None,
) -> DataFrame:
    """Validate the rows of a new table, setting each ``outcome`` to the first failed check, or ``loaded``.

    The checks are ``unfit``, ``missing``, ``orphan``, ``duplicate_key`` and ``duplicate_<column>`` for every other
    unique column. Among duplicates that passed the earlier checks, the row with the smallest ``row_id`` is kept.
    """
    (normalized,) = _with_normalized_keys(spec, collation, incoming)
    hot = HotValues(
        normalized, [*map(_normalized_column_name, spec.unique), *spec.foreign_keys]
    )
    is_incomplete = any_of(F.col(name).isNull() for name in spec.required)
    rows = normalized.withColumn(
        "outcome",
        when(has_invalid_literal(spec), "unfit").when(is_incomplete, "missing"),
    )
    for name, parent in spec.foreign_keys.items():
        parent_keys = parents[parent].select(name, lit(True).alias("_known"))
        is_orphan = F.col(name).isNotNull() & F.col("_known").isNull()
        rows = _mark_failed(
            lookup(rows, parent_keys, name, "left", hot), is_orphan, "orphan"
        ).drop("_known")
    if spec.foreign_keys:
        rows = materialize(rows)
    for name in spec.unique:
        grouped = rows.where(F.col("outcome").isNull()).groupBy(
            _normalized_column_name(name)
        )
        duplicates = grouped.agg(
            F.min("row_id").alias("_first"), count("*").alias("_rows")
        ).where(F.col("_rows") > 1)
        rows = lookup_aggregate(
            rows, duplicates.drop("_rows"), _normalized_column_name(name), "left", hot
        )
        outcome = "duplicate_key" if name == spec.key else f"duplicate_{name}"
        rows = _mark_failed(rows, F.col("row_id") > F.col("_first"), outcome).drop(
            "_first"
        )
    return rows.select(
        *incoming.columns, coalesce("outcome", lit(LOADED)).alias("outcome")
    )


def find_losing_batches(claims: DataFrame, hot: HotValues | None = None) -> DataFrame:
    """Return each ``batch_id`` rejected when batches claim their unique values atomically, in ascending id order.

    ``claims`` has one row per ``batch_id`` and ``claim``. Joins resolve simple conflicts, such as duplicate batches,
    leaving chains of overlapping batches. Their claims are range partitioned, about ``RANGE_ROWS`` per partition, and
    each task resolves its partition in order; a batch that depends on an earlier partition is deferred to the next
    pass. A chain therefore needs at most one pass per partition, regardless of its length or the cluster size.
    """
    hot = hot or HotValues(claims, ["batch_id", "claim"])
    rejected_dfs = []
    for resolve in cycle([partial(_resolve_simple_conflicts, hot=hot), _settle_ranges]):
        contested = materialize(_find_conflicting_claims(claims, hot))
        if contested.isEmpty():
            break
        states = materialize(
            resolve(contested).groupBy("batch_id").agg(F.max("state").alias("state"))
        )
        pending, rejected = (
            states.where(F.col("state") == state).drop("state")
            for state in (_WAITING, _LOST)
        )
        rejected_dfs.append(rejected)
        if pending.isEmpty():
            break
        # Keep accepted batches so the next pass can reject pending batches that conflict with them.
        claims = lookup(
            contested.drop("earliest"), rejected, "batch_id", "left_anti", hot
        )
    return union_all([contested.select("batch_id").limit(0), *rejected_dfs])


def _normalized_column_name(name: str) -> str:
    """Return the name of the normalized column used to compare a unique column's values."""
    return f"_unique_{name}"


def _with_normalized_keys(
    spec: TableSpec, collation: str | None, *tables: DataFrame
) -> list[DataFrame]:
    """Add a normalized copy of each unique column to every table, so equivalent values compare exactly equal.

    Under a collation, a string is normalized to the minimum of its equivalent spellings across all the tables.
    """
    normalized = [
        table.withColumns(
            {_normalized_column_name(name): F.col(name) for name in spec.unique}
        )
        for table in tables
    ]
    for name in spec.unique:
        if collation and isinstance(spec.schema[name].dataType, StringType):
            spellings = union_all(table.select(name) for table in tables).distinct()
            spellings = spellings.withColumn("_value", with_collation(name, collation))
            canonical = spellings.groupBy("_value").agg(
                F.min(name).alias(_normalized_column_name(name))
            )
            key_mapping = materialize(
                spellings.join(canonical, "_value").drop("_value")
            )
            normalized = [
                lookup(
                    table.drop(_normalized_column_name(name)), key_mapping, name, "left"
                )
                for table in normalized
            ]
            normalized[0] = materialize(normalized[0])
    return normalized


def _prevalidate_batches(
    incoming: DataFrame, spec: TableSpec, violations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each batch's row count and the violations that do not depend on other batches."""
    row_checks = {
        **{
            f"{column.name} does not fit its type": is_invalid_literal(column)
            for column in spec.columns
            if not column.is_id
        },
        **{f"{name} is missing": F.col(name).isNull() for name in spec.required},
    }
    # Encode the reasons as a bitmask, so all checks combine in a single fixed-width aggregate.
    bits = {
        reason: lit(1 << position)
        for position, reason in enumerate(sorted([*row_checks, *violations]))
    }
    row_mask = sum(
        when(failed, bits[reason]).otherwise(0) for reason, failed in row_checks.items()
    )
    results = incoming.select(
        "batch_id", lit(1).alias("rows"), row_mask.alias("faults")
    )
    for reason, rows in violations.items():
        results = results.union(rows.select("batch_id", lit(0), bits[reason]))
    reasons = matching_labels(
        {reason: bit_or("faults").bitwiseAND(bit) != 0 for reason, bit in bits.items()}
    )
    return results.groupBy("batch_id").agg(
        F.sum("rows").alias("row_count"), reasons.alias("reasons")
    )


def _find_violations(
    incoming: DataFrame,
    spec: TableSpec,
    stored: Mapping[str, DataFrame],
    hot: HotValues,
) -> dict[str, DataFrame]:
    """Return, by reason, the ``batch_id`` of rows that violate key constraints in their batch or against stored data."""
    violations = {}
    for name in spec.unique:
        values = incoming.select("batch_id", _normalized_column_name(name)).dropna()
        existing = stored[spec.name].select(_normalized_column_name(name))
        violations[f"{name} repeats in the batch"] = (
            values.groupBy(*values.columns).count().where(F.col("count") > 1)
        )
        # Stored rows may never have been validated, so only the primary key is assumed to be unique.
        existing = existing if name == spec.key else existing.distinct()
        violations[f"{name} is already stored"] = lookup(
            values, existing, _normalized_column_name(name), "left_semi", hot
        )
    for name, parent in spec.foreign_keys.items():
        references = incoming.select("batch_id", name).dropna()
        violations[f"{name} has no parent"] = lookup(
            references, stored[parent].select(name), name, "left_anti", hot
        )
    return violations


def _mark_failed(rows: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return rows.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _find_conflicting_claims(claims: DataFrame, hot: HotValues) -> DataFrame:
    """Return the claims made by more than one batch, each with the lowest of those batch ids as ``earliest``."""
    bounds = claims.groupBy("claim").agg(
        F.min("batch_id").alias("earliest"), F.max("batch_id").alias("latest")
    )
    conflicts = bounds.where(F.col("earliest") < F.col("latest")).drop("latest")
    return lookup_aggregate(claims, conflicts, "claim", "inner", hot)


def _resolve_simple_conflicts(contested: DataFrame, hot: HotValues) -> DataFrame:
    """Assign each claim a ``state``: a batch that is earliest on all its claims wins, and conflicting batches lose."""
    is_earliest = F.col("batch_id") == F.col("earliest")
    win_flags = (
        contested.groupBy("batch_id")
        .agg(every(is_earliest).alias("wins"))
        .toDF("earliest", "wins")
    )
    state = when(is_earliest, _WON).when(F.col("wins"), _LOST).otherwise(_WAITING)
    return lookup(contested, win_flags, "earliest", "inner", hot).select(
        "batch_id", state.alias("state")
    )


def _settle_ranges(contested: DataFrame) -> DataFrame:
    """Return the ``state`` of each batch in each range partition. A very large batch spans several partitions."""
    n_partitions = math.ceil(contested.count() / RANGE_ROWS)
    partitioned = contested.repartitionByRange(
        n_partitions, "batch_id", "claim"
    ).sortWithinPartitions("batch_id")
    claim = to_json(struct("claim")).alias("claim")
    ordered = partitioned.select(
        "batch_id",
        claim,
        "earliest",
        (spark_partition_id() > 0).alias("follows_others"),
    )
    return ordered.mapInPandas(_make_range_resolver(), "batch_id bigint, state int")


def _make_range_resolver() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the function that resolves one partition in order. As a closure, it runs on executors without this package."""

    def resolve_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accepted_claims = set()
        pending_claims = set()
        states = {}
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        for batch_id, group in groupby(rows, key=lambda row: row.batch_id):
            batch = list(group)
            claims = {row.claim for row in batch}
            # Batches up to and including this partition's first may have claims in another partition.
            first_id = next(iter(states), batch_id)
            external_ids = [
                row.earliest
                for row in batch
                if row.follows_others and row.earliest <= first_id
            ]
            if not claims.isdisjoint(accepted_claims):
                states[batch_id] = _LOST
            elif not claims.isdisjoint(pending_claims) or any(
                earliest < batch_id for earliest in external_ids
            ):
                states[batch_id] = _WAITING
                pending_claims |= claims
            else:
                states[batch_id] = _WON
                (pending_claims if external_ids else accepted_claims).update(claims)
        yield pd.DataFrame(
            {"batch_id": list(states), "state": list(states.values())}, dtype="int64"
        )

    return resolve_partition
