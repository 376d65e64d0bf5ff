"""The event log as a stream, and the plumbing shared by the streaming jobs.

Events arrive as Parquet files in ``server_received_at`` order.  A job reads
them with the log's declared schema, processes each micro-batch and keeps its
progress in a checkpoint folder next to its output, so a restarted job picks
up at the first unprocessed file.  Jobs here run with ``availableNow``: they
process everything that has arrived and stop, which is how a scheduled
incremental job runs; the same code runs continuously with another trigger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pageperf.specs import EVENT_SCHEMA


def source_pattern(path: str) -> str:
    """A file-source pattern that matches exactly ``path``, whether it is a
    folder of arriving Parquet files or a single Parquet file.

    The file source wants a folder or a glob; bracketing the last character
    makes a glob that matches no other name.
    """
    path = path.rstrip("/")
    last = path[-1]
    if last in "[]{}*?\\":
        raise ValueError(f"path must not end in a glob character: {path!r}")
    return f"{path[:-1]}[{last}]"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a streaming DataFrame under its declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(path))


def state_root(root: str, source: str) -> str:
    """A job's folder for one source: outputs and checkpoints of a stream are
    tied to the files it read, so each source gets its own folder."""
    return f"{root.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                output_mode: str = "append") -> None:
    """Run ``handle(batch, batch_id)`` on every micro-batch that is available
    and wait until all have been processed.

    ``handle`` must be idempotent per ``batch_id``: after a failure Spark
    replays the last batch with the same id.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
