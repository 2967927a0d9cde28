"""Replay a stored table to a streaming job as batches of incoming files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_to_timestamp, unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from chargesift.functions.clock import DAY
from chargesift.scratch import create_scratch_dir
from chargesift.session import session_settings
from chargesift.sources import files
from chargesift.streaming.runner import run_available_now

_QUANTILE_ERROR = 0.01
_ROWS_PER_FILE = 50_000
_COMPRESSION = {"parquet": "zstd", "json": "gzip", "csv": "gzip"}


def simulate_arrival_time(
    timestamp: Column | str, id_col: str, max_delay_seconds: int = DAY
) -> Column:
    """Return an arrival time in epoch seconds: the timestamp (0 if null) plus a delay derived from the ID's hash."""
    return (
        zeroifnull(unix_seconds(timestamp))
        + (F.hash(id_col) / 2**32 + 0.5) * max_delay_seconds
    )


def upload_time() -> Column:
    """Return a raw row's arrival time, within one second of the upload time in its ``batch_id`` column."""
    return simulate_arrival_time(
        try_to_timestamp("batch_id", lit("yyyyMMdd_HHmmss")), "transaction_id", 1
    )


class Replay:
    """Replays all rows of a table, unchanged, as a sequence of roughly equal-sized batches."""

    def __init__(
        self,
        rows: DataFrame,
        arrival: Column,
        num_batches: int = 3,
        file_format: str = "parquet",
        subfolder: str = "rows",
        numbered: bool = False,
    ):
        """Split the rows into batches by ``arrival``: a time or, if ``numbered``, a zero-based batch index.

        Batches are delivered to ``subfolder`` of :attr:`inbox`.
        """
        self.spark = rows.sparkSession
        replay_dir = create_scratch_dir(self.spark, "replay")
        self.inbox = f"{replay_dir}/inbox"
        self._outbox, self._target = f"{replay_dir}/outbox", f"{self.inbox}/{subfolder}"
        self._format = file_format
        self._schema = rows.schema
        self._waiting = list(range(num_batches))

        probabilities = [i / num_batches for i in range(1, num_batches)]
        arrivals_df = rows.withColumn("arrival", arrival)
        boundaries = (
            range(num_batches - 1)
            if numbered
            else arrivals_df.approxQuantile("arrival", probabilities, _QUANTILE_ERROR)
        )
        batch_index = expr(
            " + ".join(f"int(arrival > {boundary}D)" for boundary in boundaries) or "0"
        )
        batched_df = arrivals_df.withColumn("portion", batch_index).drop("arrival")
        writer = batched_df.write.options(maxRecordsPerFile=_ROWS_PER_FILE)
        if file_format in _COMPRESSION:
            writer = writer.option("compression", _COMPRESSION[file_format])
        # Allow more concurrent file writers than batches so that tasks don't have to sort, and spill, their input.
        with session_settings(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)},
        ):
            writer.save(self._outbox, file_format, partitionBy="portion")
        files.create_dir(self.spark, self._target)

    @property
    def has_more(self) -> bool:
        """Whether any batches remain to be delivered."""
        return bool(self._waiting)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame with the table's schema."""
        reader = self.spark.readStream.format(self._format).schema(self._schema)
        return reader.option("recursiveFileLookup", "true").load(self.inbox)

    def deliver(self) -> None:
        """Move all files of the next batch into the stream's input directory at once."""
        batch_index = self._waiting.pop(0)
        if f"portion={batch_index}" in files.list_dir(self.spark, self._outbox):
            files.move(
                self.spark,
                f"{self._outbox}/portion={batch_index}",
                f"{self._target}/portion-{batch_index}",
            )


def run_replay(spark: SparkSession, writer: DataStreamWriter, *replays: Replay) -> None:
    """Deliver and process batches one at a time. The query stops after each and resumes from its checkpoint."""
    checkpoint_dir = create_scratch_dir(spark, "progress")
    while all(replay.has_more for replay in replays):
        for replay in replays:
            replay.deliver()
        run_available_now(spark, writer, checkpoint_dir)
