"""Base class and idempotent sinks for exactly-once streaming jobs over file sources."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexikin.sources.files import HadoopFiles, escape_glob, generate_folder_name
from lexikin.sources.scratch import new_scratch_path, scratch_scope
from lexikin.sources.tables import SCHEMAS, read_parquet
from lexikin.sources.versioned import VersionedTable


class StreamJob(ABC):
    """Base class for jobs that stream one input table from a folder of Parquet files.

    The checkpoint and results are stored under ``output``, so a job restarted with the same folder
    resumes where it stopped. Spark may replay a micro-batch after a failure; writes to the tables
    in this module are idempotent per batch ID.

    There is no watermark. Late rows always update the stored result, and message IDs stay in
    Spark's state store indefinitely so that late duplicates are still dropped.
    """

    input_table: str
    message_id: str | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored results of all processed batches."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = 16 << 30,
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or with ``availableNow`` if None."""
        stream_df = (
            self.spark.readStream.schema(SCHEMAS[self.input_table])
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(escape_glob(input_dir))
        )
        if self.message_id is not None:
            stream_df = stream_df.dropDuplicates([self.message_id])
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            stream_df.writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Process all available files, then stop."""
        self.start(input_dir).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch before processing, so state is updated once and AQE can apply."""
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.process(read_parquet(self.spark, path, batch_df.schema), batch_id)


class AppendOnlyTable:
    """A table where each micro-batch writes a Parquet folder followed by a commit marker.

    Marker file names encode the batch ID and folder, so one listing finds all committed parts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = HadoopFiles(spark)
        self._markers = f"{folder}/batches"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        if str(batch_id) not in self._parts():
            part = generate_folder_name("part")
            df.write.parquet(f"{self.folder}/{part}")
            self._files.write_text(f"{self._markers}/{batch_id}={part}", "")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        parts = self._parts().values()
        if not parts:
            raise FileNotFoundError(f"No batch has been stored in {self.folder}")
        return self.spark.read.parquet(
            *[escape_glob(f"{self.folder}/{part}") for part in parts]
        )

    def _parts(self) -> dict[str, str]:
        return dict(
            name.split("=")
            for name in self._files.names(self._markers)
            if name[0] != "."
        )


class RunningAggregateTable:
    """A stored aggregate that is updated incrementally by each micro-batch.

    ``aggregations`` maps each value column to an aggregate function that can be reapplied to its
    own partial results, such as sum or max.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        **aggregations: Callable[[str], Column],
    ):
        self._key = key
        self._merges = aggregations
        self._table = VersionedTable(spark, folder, self._aggregate)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate and upsert a batch unless it has already been committed."""
        self._table.upsert(self._aggregate(df), "stream", batch_id)

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per key."""
        return self._table.read()

    def _aggregate(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._merges.items()
        ]
        return df.groupBy(*self._key).agg(*agg_exprs)
