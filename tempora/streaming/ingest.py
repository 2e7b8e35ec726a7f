"""Continuous, replay-safe ingest of landing files into the event log.

Each micro-batch runs :func:`tempora.operators.ingest.ingest_batch`, which
appends only contents the log does not hold. The stream's checkpoint records
which files were processed; if a batch is re-run after a failure, or a file
is delivered again under another name, the anti-join against the log makes
it append nothing. No row is too late: the log itself is the memory of what
was seen, so nothing depends on a watermark.

Files may land in any order. Read the log with
:func:`tempora.operators.ingest.read_first_sightings` to get the lowest batch
that delivered each content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.ingest import ingest_batch
from tempora.sources.tables import schema_of


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files landing under ``path`` (a folder or glob).

    The declared ``schema`` is required; nothing is inferred.
    """
    reader = spark.readStream.format(format).schema(schema_of(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def ingest_stream(
    stream: DataFrame,
    log_path: str,
    cols: Sequence[str],
    date_col: str,
    checkpoint: str,
    batch_col: str | None = None,
    seen_col: str | None = None,
    algorithm: str = "sha256",
    encoding: str = "json",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads every micro-batch into the log at ``log_path``.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise ``processing_time`` sets a periodic trigger.
    Progress is kept in ``checkpoint``; restarting with the same checkpoint
    resumes without loss or duplicates.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, log_path, cols, date_col, batch_col, seen_col, algorithm=algorithm, encoding=encoding)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
