"""Streams of readings and of delivered lines, merged batch by batch.

Each batch adds its own best reading per series and day to a table that only
grows; the best of all of them is the current reading. A batch that is repeated
after a stop adds rows that change nothing, so results are the same for any
batch boundaries and any number of restarts. No row is too late: there is no
watermark. Every ``COMPACT_EVERY`` batches the tables are written anew without
the rows that no longer count, so they grow with the series days, not with the
messages. The former tables stay on disk until someone deletes them.

A stream keeps everything in one folder: ``progress`` and its tables. Started
again with the same folder, it goes on after the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.operators.features import build_features, latest_row
from peakwise.plans import updates
from peakwise.sources import feed, generations, lines
from peakwise.sources.series_table import SeriesTable
from peakwise.sources.tables import SCHEMAS, table_path

COMPACT_EVERY = 20
READINGS = "series_id string, date date, hour int, obs_id bigint, ingested_at timestamp_ntz"
REJECTS = "obs_id bigint, series_id string, obs_date date, peak_hour int, ingested_at timestamp_ntz, reason string"
LINES = "series_id string, date date, hour int, received_at timestamp_ntz, line_no int"
LINE_REJECTS = "line_id bigint, series_id string, source_path string, line_no int, line string, reason string"


def arriving(spark: SparkSession, root: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """The table ``name`` of ``root`` as a stream of its files, oldest first.

    Streams take a single file only by a pattern, so the path's last letter is
    written as one; it fits a file and a folder alike.
    """
    path = table_path(root, name)
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


def run(stream: DataFrame, folder: str, step: Callable[[DataFrame], None], compact: Callable[[], None]) -> None:
    """Apply ``step`` to every batch that is there and not done yet, and ``compact`` the tables now and then."""

    def once_read(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            step(batch)
        finally:
            batch.unpersist()
        if (number + 1) % COMPACT_EVERY == 0:
            compact()

    stream.writeStream.foreachBatch(once_read).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()


def grown(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """The rows added so far to a table of ``folder``; none before the first batch."""
    return spark.read.schema(schema).parquet(generations.newest(spark, f"{folder}/{name}", schema))


def add(rows: DataFrame, folder: str, name: str) -> None:
    rows.write.mode("append").parquet(generations.newest(rows.sparkSession, f"{folder}/{name}", rows.schema))


def current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One current reading per series and day of all batches so far."""
    return feed.latest_per_day(grown(spark, folder, "readings", READINGS))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected messages so far, each once."""
    return grown(spark, folder, "rejects", REJECTS).dropDuplicates(["obs_id"])


def ingest_readings(
    messages: DataFrame, series: DataFrame, folder: str, then: Callable[[DataFrame], None] | None = None, tables: Sequence[SeriesTable] = ()
) -> None:
    """Read the message stream to its end: good readings go to the readings
    table, others with a reason to the quarantine. ``then`` gets each batch
    after its readings are saved; the ``tables`` that it updates are compacted too."""

    def step(batch: DataFrame) -> None:
        add(feed.current_readings(batch, series), folder, "readings")
        add(feed.feed_rejects(batch, series), folder, "rejects")
        if then:
            then(batch)

    def compact() -> None:
        generations.renew(current_readings(messages.sparkSession, folder), f"{folder}/readings")
        for table in tables:
            table.compact()

    run(messages, folder, step, compact)


def keep_latest_features(messages: DataFrame, series: DataFrame, holidays: DataFrame, folder: str) -> DataFrame:
    """Read the message stream to its end and keep one feature row per series,
    that of its latest day. Returns the table of these rows."""
    spark = messages.sparkSession
    starts = feed.stream_registry(series)
    dense = SeriesTable(spark, f"{folder}/dense", updates.DENSE_SCHEMA)
    none = latest_row(build_features(spark.createDataFrame([], updates.DENSE_SCHEMA), series, holidays))
    latest = SeriesTable(spark, f"{folder}/latest_features", ", ".join(f"{name} {kind}" for name, kind in none.dtypes))

    def refresh(batch: DataFrame) -> None:
        touched = updates.touched_series(batch)
        updates.merge_readings(dense, current_readings(spark, folder), touched, starts)
        rows = dense.read().join(touched, "series_id", "left_semi")
        latest.replace(latest_row(build_features(rows, series, holidays)))

    ingest_readings(messages, series, folder, refresh, [dense, latest])
    return latest.read()


def load_lines(deliveries: DataFrame, series: DataFrame, folder: str) -> DataFrame:
    """Read the stream of delivered lines to its end and keep the dense series
    of the files current. Returns the dense table; unusable lines are in
    ``line_quarantine``."""
    spark = deliveries.sparkSession
    starts = lines.file_registry(series)
    dense = SeriesTable(spark, f"{folder}/dense", updates.DENSE_SCHEMA)

    def step(batch: DataFrame) -> None:
        good = lines.usable_lines(batch, series)
        add(good.select("series_id", "date", "hour", "received_at", "line_no"), folder, "lines")
        add(lines.scan_rejects(batch, series), folder, "line_rejects")
        touched = good.select("series_id").distinct()
        updates.merge_readings(dense, lines.latest_lines(grown(spark, folder, "lines", LINES)), touched, starts)

    def compact() -> None:
        best = F.max(F.struct("received_at", "line_no", "hour")).alias("best")
        generations.renew(grown(spark, folder, "lines", LINES).groupBy("series_id", "date").agg(best).select("series_id", "date", "best.*"), f"{folder}/lines")
        dense.compact()

    run(deliveries, folder, step, compact)
    return dense.read()


def line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines so far, each once."""
    return grown(spark, folder, "line_rejects", LINE_REJECTS).dropDuplicates(["line_id"])
