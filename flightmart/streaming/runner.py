"""Write a stream to a store with exactly-once semantics.

Spark may replay a micro-batch after a restart. The store therefore commits each batch ID atomically
with its rows, and batches that are already committed are skipped. Batches that share a store run
serially, and each sees all earlier commits.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flightmart.sources.files import Folder
from flightmart.sources.scratch import transient
from flightmart.sources.source import InsertStream
from flightmart.sources.store import Changes, Store

log = logging.getLogger(__name__)

# Returns a batch's changes or applies them directly to the store. All are committed atomically.
BatchHandler = Callable[[DataFrame], Changes | None]


def run_available_now(
    inserts: InsertStream,
    store: Store,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
    ignores_repeats: bool = False,
) -> None:
    """Process all available ``inserts`` using ``build_stream_writer``, then stop."""
    writer = build_stream_writer(inserts, store, name, handler, ignores_repeats)
    query = writer.outputMode(output_mode).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def build_stream_writer(
    inserts: InsertStream,
    store: Store,
    name: str,
    handler: BatchHandler,
    ignores_repeats: bool = False,
) -> DataStreamWriter:
    """Build a writer that commits each batch's changes, resuming from the checkpoint for ``name``.

    A rewritten source table redelivers its rows, so resuming from one raises an error unless
    ``ignores_repeats`` indicates that ``handler`` deduplicates them.
    """
    last_batch_key = f"stream.{name}.last_batch"
    source_key = f"stream.{name}.source"
    checkpoint = f"{store.root}/_checkpoints/{name}"
    if last_batch_key in store.properties and not Folder(
        store.spark, checkpoint
    ).exists("offsets"):
        raise RuntimeError(
            f"{checkpoint} is gone, so the stream cannot tell which rows are new"
        )
    is_same_source = (
        store.properties.get(source_key, inserts.generation) == inserts.generation
    )
    if not (is_same_source or ignores_repeats):
        raise RuntimeError(
            f"the source of {name} was rewritten, so its old rows would repeat"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id > store.properties.get(last_batch_key, -1):
            with transient(), store.one_step():
                store.publish(
                    properties={
                        last_batch_key: batch_id,
                        source_key: inserts.generation,
                    }
                )
                if changes := handler(batch):
                    store.apply(changes)
        else:
            log.info(
                "passing over batch %d of %s, which is already published",
                batch_id,
                name,
            )
            # Consume the whole batch so that a stateful stream can commit its state.
            batch.write.format("noop").mode("append").save()

    return inserts.rows.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
