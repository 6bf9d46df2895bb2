"""Write a stream to warehouse tables with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame

from plantlake.sources.loads import require_same_settings
from plantlake.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Time between micro-batches, such as ``"1 minute"``. If set, the job runs until it is
            stopped. Otherwise, it processes the available files and returns.
        max_files: Maximum number of new files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = 1000

    @property
    def trigger(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


CATCH_UP_TRIGGER = TriggerConfig()
# Interval-triggered jobs block, so concurrent jobs run in threads. PySpark's first callback setup isn't thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    settings: str = "",
    on_published: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch to ``process_batch`` and commit its writes atomically with the micro-batch ID.

    After a restart, Spark replays the last micro-batch if its checkpoint doesn't show it as complete. The stored
    ID identifies committed micro-batches, so those replays are skipped. ``on_published`` runs after each commit,
    and once at startup in case the previous run stopped just before calling it.
    """
    progress_key = f"{job_name} micro-batch"
    require_same_settings(warehouse, f"{job_name} settings", settings)
    on_published()

    def process_batch_once(batch_df: DataFrame, micro_batch_id: int) -> None:
        last_committed_id = warehouse.progress(progress_key)
        if last_committed_id is not None and micro_batch_id <= last_committed_id:
            return
        with warehouse.change() as txn:
            process_batch(txn, batch_df)
            txn.record(progress_key, micro_batch_id)
            txn.record(f"{job_name} settings", settings)
        on_published()

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch_once).trigger(
            **pace.trigger
        )
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.progress(progress_key) is None:
        # No files have arrived yet. Commit an empty micro-batch so the tables exist for readers.
        process_batch_once(warehouse.spark.createDataFrame([], stream.schema), -1)
