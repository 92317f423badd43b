"""Start streaming queries with common checkpoint, trigger and state store settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Most streams here never drop late data, so their state must be stored on disk rather than the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Holds a stream's trigger interval and the folder for its checkpoint and state tables.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes all available data and
    stops. Restarting with the same ``folder`` resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with a configured sink. Session state store settings override the defaults."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress").trigger(
            **trigger
        )
        unset_options = [
            name for name in _STATE_STORE_DEFAULTS if spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_options:
                spark.conf.set(name, _STATE_STORE_DEFAULTS[name])
            return writer.start()
        finally:
            for name in unset_options:
                spark.conf.unset(name)

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a stream that passes each micro-batch to ``process_batch``, which must be idempotent."""
        return self.start(
            df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
