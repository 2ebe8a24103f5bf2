"""A byte-level language model based on logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

Each predictor uses the last few bytes as context and looks up how often the next bit was 0 or 1 in the training data.
A mixer sums the predictors' log odds with weights gated by the bit's position in its byte, and an adaptive probability
map refines the result. Both learn online: they are reset for each document and take a gradient step after each
segment. Documents are therefore independent, so a task can score many of them in one vectorised batch.

Counts are exact for every context, regardless of the number of contexts; see ``context_counts``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.arrays import ROW_BYTES, iter_text_chunks
from tillworks.llm.context_counts import (
    RESPONSE_SCHEMA,
    HISTORY,
    LOG_ODDS_UNIT,
    REQUEST_SCHEMA,
    build_odds_responses,
    assemble_block_odds,
    build_odds_requests,
    extract_byte_ngrams,
)
from tillworks.llm.perfect_hash import PerfectHash
from tillworks.llm.shipping import ship_library

# A task holds about this much text plus its n-gram odds. Smaller blocks give the same counts but shuffle more data.
BLOCK_BYTES = 16 << 20
# Bytes between updates of the mixer and the adaptive map, and their learning rates.
SEGMENT_LENGTH = 128
MIXER_LEARNING_RATE = 0.002
MAP_LEARNING_RATE = 0.02
# The adaptive map stores one correction per unit-width bucket of the mixed log odds, clipped to this many buckets.
MAP_STEPS = 16

_LANES = 48
# The mixer batches texts of similar length, so it needs a large pool to group them from.
_CODING_BATCH_SIZE = 4 << 20
# Maps each byte to its bits as -1 or 1, most significant first. The last row is zero padding for finished texts.
_BIT_SIGNS = np.vstack(
    [
        np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1,
        np.zeros(8),
    ]
).astype("f4")


@dataclass(frozen=True)
class ContextSettings:
    """Model configuration: ``orders`` holds each predictor's context length in bytes."""

    orders: tuple[int, ...] = (1, 2, 4, 6)

    def __post_init__(self):
        if not self.orders or not all(
            1 <= order <= len(HISTORY) for order in self.orders
        ):
            raise ValueError(f"contexts are 1 to {len(HISTORY)} bytes long")


def compute_code_lengths(
    texts: DataFrame, settings: ContextSettings = ContextSettings()
) -> DataFrame:
    """Compute the code length (``bits``) and coded byte count (``n_bytes``) of the ``text`` for each distinct ``key``.

    ``key`` is a ``documents.row_key``. The predictors are trained on every byte of every row that is not ``held_out``.
    """
    ship_library(texts.sparkSession)
    total_bytes = texts.agg(
        zeroifnull(F.sum(zeroifnull(octet_length("text")).cast("long") + ROW_BYTES))
    ).first()[0]
    # Use as many shards as blocks, so each shard receives about as much data as one block sends.
    n_partitions = max(
        total_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return build_odds_requests(block, settings.orders, n_partitions)

    def build_responses(requests: pa.Table) -> pa.Table:
        return build_odds_responses(requests, settings.orders)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        grams, odds = assemble_block_odds(
            block, responses, settings.orders, n_partitions
        )
        mixer = ContextMixer(settings, PerfectHash.of(grams), odds)
        lengths = [
            mixer.code_lengths(chunk["text"])
            for chunk in iter_text_chunks(block.to_batches(), _CODING_BATCH_SIZE)
        ]
        bits, n_bytes = map(np.concatenate, zip(*lengths))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "digest": block["digest"],
                "bits": bits,
                "n_bytes": n_bytes,
            }
        )

    with_block_id = texts.select(
        pmod(xxhash64("key"), n_partitions).cast("int").alias("block"),
        "key.*",
        "held_out",
        "text",
    )
    blocks = (
        with_block_id.repartitionById(n_partitions, "block")
        .groupBy("block", "doc_id", "digest")
        .agg(first("text").alias("text"), count_if(~col("held_out")).alias("copies"))
    )
    requests = (
        blocks.groupBy("block")
        .applyInArrow(build_requests, REQUEST_SCHEMA)
        .repartitionById(n_partitions, "shard")
    )
    responses = (
        requests.groupBy("shard", "predictor")
        .applyInArrow(build_responses, RESPONSE_SCHEMA)
        .repartitionById(n_partitions, "block")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scored = cogrouped.applyInArrow(
        score_block, "doc_id long, digest long, bits double, n_bytes long"
    )
    return scored.select(struct("doc_id", "digest").alias("key"), "bits", "n_bytes")


@dataclass(frozen=True)
class ContextMixer:
    """Trained predictors for one block of texts. ``grams`` maps each highest-order n-gram to its row in ``odds``.

    Each cell packs one predictor's log odds of a 1 for the eight bits of the n-gram's last byte.
    """

    contexts: ContextSettings
    grams: PerfectHash
    odds: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its coded byte count, including the end marker."""
        order = max(self.contexts.orders)
        grams, offsets = extract_byte_ngrams(texts, order)
        data = grams.view(np.uint8)[order::8].copy()
        rows = self.grams.positions(grams)
        sizes = np.diff(offsets)
        bits = np.zeros(len(sizes))
        longest_first = np.argsort(-sizes, kind="stable")
        for start in range(0, len(sizes), _LANES):
            text_idx = longest_first[start : start + _LANES]
            bits[text_idx] = self._code_together(
                data, rows, offsets[text_idx], sizes[text_idx]
            )
        return bits, sizes

    def _code_together(
        self, data: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute code lengths segment by segment for a batch of texts sorted by descending size.

        Each column is one (text, bit position) pair; the bit position gates the mixer weights.
        """
        n_inputs = len(self.contexts.orders)
        n_columns = 8 * len(sizes)
        weights = np.full((n_inputs, n_columns), LOG_ODDS_UNIT / n_inputs, np.float32)
        corrections = np.zeros(n_columns * MAP_STEPS, np.float32)
        map_midpoints = (np.arange(n_columns, dtype=np.float32) + 0.5) * MAP_STEPS
        nats = np.zeros(n_columns)
        for offset in range(0, sizes[0], SEGMENT_LENGTH):
            n_active = np.count_nonzero(sizes > offset)
            width = 8 * n_active
            positions = np.arange(offset, min(offset + SEGMENT_LENGTH, sizes[0]))[
                :, None
            ]
            segment_idx = starts[:n_active] + np.minimum(
                positions, sizes[:n_active] - 1
            )
            symbols = np.where(
                positions < sizes[:n_active], data.take(segment_idx), np.intp(256)
            )
            signs = _BIT_SIGNS.take(symbols, axis=0).reshape(-1, width)
            inputs = self._predictions(rows.take(segment_idx))

            # Reuse buffers in place to keep the working set in the CPU cache.
            logits = np.einsum("isc,ic->sc", inputs, weights[:, :width])
            scratch = np.floor(logits)
            scratch.clip(-MAP_STEPS / 2, MAP_STEPS / 2 - 1, out=scratch)
            buckets = np.add(scratch, map_midpoints[:width], out=scratch).astype(
                np.intp
            )
            logits += corrections.take(buckets, out=scratch, mode="clip")
            logits *= signs
            error_odds = np.exp(
                np.negative(logits, out=logits).clip(-np.inf, 80, out=logits),
                out=logits,
            )
            normalizer = np.add(error_odds, 1, out=scratch)
            errors = np.divide(error_odds, normalizer, out=error_odds)
            errors *= signs
            nats[:width] += np.einsum(
                "sc,sc->c", np.log(normalizer, out=normalizer), np.abs(signs, out=signs)
            )

            weights[:, :width] += (
                MIXER_LEARNING_RATE
                * LOG_ODDS_UNIT**2
                * np.einsum("isc,sc->ic", inputs, errors)
            )
            corrections[: width * MAP_STEPS] += MAP_LEARNING_RATE * np.bincount(
                buckets.ravel(), errors.ravel(), width * MAP_STEPS
            )
        return nats.reshape(-1, 8).sum(axis=1) / np.log(2)

    def _predictions(self, rows: np.ndarray) -> np.ndarray:
        """Return log odds in units of ``LOG_ODDS_UNIT``, with shape (predictor, segment position, column)."""
        packed = self.odds.take(rows.ravel(), axis=0).T.copy()
        return (
            packed.view(np.int8).reshape(len(packed), len(rows), -1).astype(np.float32)
        )
