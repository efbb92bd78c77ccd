"""Micro-batch upserts into keyed tables.

Each micro-batch is typed, reduced to its storable rows, cached once and
written to the keyed table under its own batch id. Writing a batch id again
replaces that batch's folder, so a batch replayed after a failure or a
restart never duplicates rows, and the key resolves redelivered messages.
Empty micro-batches are skipped. A failed write is retried a bounded number
of times, waiting between attempts, and then fails the query; the cached
batch is computed once across attempts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.keyed import KeyedTable
from tarmac.plans.feeds import FeedSpec

# Default write attempts per micro-batch and seconds to wait after a failure.
WRITE_ATTEMPTS = 5
RETRY_WAIT_S = 5.0

BatchWriter = Callable[[DataFrame, int], None]


def keyed_writer(table: KeyedTable) -> BatchWriter:
    """Write a micro-batch's rows as load ``batch_id`` of ``table``."""
    def write(rows: DataFrame, batch_id: int) -> None:
        table.upsert(rows, load_id=f"b{batch_id:012d}", only_winners=False)
    return write


def upsert_batches(spec: FeedSpec, writer: BatchWriter, attempts: int = WRITE_ATTEMPTS,
                   wait_s: float = RETRY_WAIT_S) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing the batch's storable rows with retries."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(spec.storable()).select(*spec.columns, *spec.order).persist()
        try:
            if rows.isEmpty():
                return
            for attempt in range(1, attempts + 1):
                try:
                    writer(rows, batch_id)
                    return
                except Exception:
                    if attempt == attempts:
                        raise
                    time.sleep(wait_s)
        finally:
            rows.unpersist()
    return handle


def start_upsert_stream(typed: DataFrame, spec: FeedSpec, writer: BatchWriter, checkpoint: str,
                        trigger: dict, name: str | None = None, attempts: int = WRITE_ATTEMPTS,
                        wait_s: float = RETRY_WAIT_S) -> StreamingQuery:
    """Start a stream of typed rows upserted per micro-batch, with progress kept in ``checkpoint``."""
    w = (typed.writeStream.foreachBatch(upsert_batches(spec, writer, attempts, wait_s))
         .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        w = w.queryName(name)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to consume its backlog and stop.

    A failure of the query is raised here.
    """
    try:
        query.awaitTermination()
    finally:
        query.stop()
