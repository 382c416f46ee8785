"""Stages written once per session follow their input files."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.session import by_series, finished_writes, materialise


def test_new_rows_and_other_folders_are_seen(spark, tmp_path):
    def total(folder: str) -> int:
        return materialise(spark, folder, "total", lambda: spark.read.parquet(f"{folder}/t.parquet").groupBy().count(), tables=["t"]).first()[0]

    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    spark.range(3).write.parquet(f"{first}/t.parquet")
    spark.range(5).write.parquet(f"{second}/t.parquet")
    assert [total(first), total(second), total(first)] == [3, 5, 3]
    spark.range(4).write.mode("append").parquet(f"{first}/t.parquet")
    spark.range(9).write.parquet(f"{first}/other.parquet")
    assert [total(first), total(second)] == [7, 5]


def test_only_complete_writes_are_found(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "runs" / "a"))
    (tmp_path / "runs" / "b").mkdir()
    assert [p.split("/")[-1] for p in finished_writes(spark, f"{tmp_path}/runs/*")] == ["a"]


def test_united_series_are_read_where_their_parts_were_written(spark, small):
    files = common.union_series(spark, small).inputFiles()
    assert {f.split("/stages/")[1].split("-")[0] for f in files} == {"file_dense", "stream_dense"}


def test_tasks_of_series_stay_as_small_when_rows_grow(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) as series_id", "id")
    partitions = [by_series(rows, n).rdd.getNumPartitions() for n in (10, 1_000_000, 30_000_000, 300_000_000)]
    assert partitions == [1, 25, 101, 1001]
    places = by_series(rows, 30_000_000).select("series_id", F.spark_partition_id().alias("task")).distinct()
    assert places.count() == 7
