"""Start streaming queries that resume from their checkpoints.

No query here uses a watermark, because reports can arrive years late and must still be processed.
Instead, each job documents what bounds its state, or stores that state in a table.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.session import session_settings
from blotter.storage import UniqueDirectory, glob_paths

# Use RocksDB for state with one entry per message, to keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes available data and stops.
    The number of state partitions is fixed on the first start and defaults to one per core. Set
    ``state_partitions`` if the cluster is expected to grow.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def from_scratch(cls, spark: SparkSession) -> "StreamRun":
        """Create an ``availableNow`` run with a new checkpoint in the shared directory."""
        return cls(UniqueDirectory(spark, "stream-progress").path)

    def is_first(self, spark: SparkSession) -> bool:
        """Return True if no micro-batch has been started with this checkpoint."""
        return not glob_paths(spark, f"{self.checkpoint}/offsets/[0-9]*")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a streaming query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_stateful(
        self, spark: SparkSession, writer: DataStreamWriter, on_disk: bool = False
    ) -> StreamingQuery:
        """Start or resume a streaming query that aggregates or deduplicates."""
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        # A streaming query copies the session's settings when it starts.
        with session_settings(
            spark, settings | (_ROCKSDB_STATE_SETTINGS if on_disk else {})
        ):
            return self.start(writer)
