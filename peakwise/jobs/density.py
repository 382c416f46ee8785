"""Jobs that find density anomalies in each series' days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.jobs.features import _FEATURES, feature_table
from peakwise.operators import density

K = "series_id"

_POINTS = _FEATURES + """,
pts AS (
  SELECT series_id, dow, month, is_weekend, hour, count(*) AS n, min(date) AS first_date
  FROM build_features GROUP BY ALL),
offs AS (
  SELECT a, b, c, d FROM range(-1, 2) t1(a), range(-1, 2) t2(b), range(-1, 2) t3(c), range(-1, 2) t4(d)
  WHERE a * a + b * b + c * c + d * d <= 2),
pairs AS (
  SELECT p.series_id, p.dow, p.month, p.is_weekend, p.hour,
         q.dow AS qdow, q.month AS qmonth, q.is_weekend AS qwe, q.hour AS qhour, q.n AS qn
  FROM pts p, offs o, pts q
  WHERE q.series_id = p.series_id AND q.dow = p.dow + o.a AND q.month = p.month + o.b
    AND q.is_weekend = p.is_weekend + o.c AND q.hour = p.hour + o.d),
dens AS (SELECT series_id, dow, month, is_weekend, hour, sum(qn) AS density FROM pairs GROUP BY ALL),
cores AS (SELECT series_id, dow, month, is_weekend, hour FROM dens WHERE density >= 15),
near_core AS (
  SELECT DISTINCT pr.series_id, pr.dow, pr.month, pr.is_weekend, pr.hour FROM pairs pr
  JOIN cores c ON c.series_id = pr.series_id AND c.dow = pr.qdow AND c.month = pr.qmonth
    AND c.is_weekend = pr.qwe AND c.hour = pr.qhour)"""

DENSITY_ANOMALIES_SQL = _POINTS + """
SELECT b.series_id, b.date, b.dow, b.month, b.is_weekend, b.hour FROM build_features b
ANTI JOIN near_core n USING (series_id, dow, month, is_weekend, hour)"""

DBSCAN_CLUSTERS_SQL = _POINTS + """,
core_edges AS (
  SELECT pr.series_id, pr.dow || ',' || pr.month || ',' || pr.is_weekend || ',' || pr.hour AS p,
         pr.qdow || ',' || pr.qmonth || ',' || pr.qwe || ',' || pr.qhour AS q
  FROM pairs pr
  SEMI JOIN cores c1 ON c1.series_id = pr.series_id AND c1.dow = pr.dow AND c1.month = pr.month
    AND c1.is_weekend = pr.is_weekend AND c1.hour = pr.hour
  SEMI JOIN cores c2 ON c2.series_id = pr.series_id AND c2.dow = pr.qdow AND c2.month = pr.qmonth
    AND c2.is_weekend = pr.qwe AND c2.hour = pr.qhour),
reach(series_id, p, q) AS MATERIALIZED (
  WITH RECURSIVE r(series_id, p, q) AS (
    SELECT series_id, p, q FROM core_edges
    UNION
    SELECT r.series_id, r.p, e.q FROM r JOIN core_edges e ON e.series_id = r.series_id AND e.p = r.q)
  SELECT * FROM r),
comp AS (
  SELECT series_id, p, min(q) AS label FROM reach GROUP BY ALL),
pts2 AS (
  SELECT *, dow || ',' || month || ',' || is_weekend || ',' || hour AS p FROM pts),
comp_first AS (
  SELECT c.series_id, c.label, min(t.first_date) AS d FROM comp c JOIN pts2 t USING (series_id, p) GROUP BY ALL),
numbered AS (
  SELECT series_id, label, CAST(row_number() OVER (PARTITION BY series_id ORDER BY d) - 1 AS INT) AS cluster
  FROM comp_first),
core_cluster AS (SELECT c.series_id, c.p, n.cluster FROM comp c JOIN numbered n USING (series_id, label)),
pair_keys AS (
  SELECT series_id, dow || ',' || month || ',' || is_weekend || ',' || hour AS p,
         qdow || ',' || qmonth || ',' || qwe || ',' || qhour AS q FROM pairs),
point_cluster AS (
  SELECT t.series_id, t.dow, t.month, t.is_weekend, t.hour,
    coalesce(
      (SELECT cc.cluster FROM core_cluster cc WHERE cc.series_id = t.series_id AND cc.p = t.p),
      (SELECT min(cc.cluster) FROM pair_keys k JOIN core_cluster cc ON cc.series_id = k.series_id AND cc.p = k.q
       WHERE k.series_id = t.series_id AND k.p = t.p),
      -1) AS cluster
  FROM pts2 t)
SELECT b.series_id, b.date, CAST(pc.cluster AS INT) AS cluster, CAST(pc.cluster = -1 AS INT) AS is_anomaly
FROM build_features b JOIN point_cluster pc USING (series_id, dow, month, is_weekend, hour)"""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return feature_table(spark, root).select(K, "date", *density.COORDS)


def clustered_days(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row's point with its density cluster (shared stage)."""
    from peakwise.session import materialise

    return materialise(spark, root, "clustered_days", lambda: density.dbscan(_rows(spark, root)))


def dbscan_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Density cluster of every feature row; -1 marks noise."""
    return clustered_days(spark, root).select(K, "date", "cluster", "is_anomaly")


def density_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Noise rows of the density clustering; prints their count and the first five."""
    out = clustered_days(spark, root).filter("is_anomaly = 1").select(K, "date", *density.COORDS)
    print(f"{out.count()} density anomalies; the first five:")
    out.orderBy(K, "date").show(5)
    return out


def anomaly_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly counts and shares per zone and year."""
    zones = common.tables(spark, root).peak_series.select(K, "zone")
    years = dbscan_clusters(spark, root).groupBy(K, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_anomaly").alias("noise"))
    return years.join(zones, K, "inner").groupBy("zone", "year").agg(
        F.sum("n").alias("n_days"),
        F.sum("noise").cast("bigint").alias("n_anomalies"),
    ).withColumn("anomaly_share", F.col("n_anomalies") / F.col("n_days"))


ANOMALY_SHARE_BY_ZONE_SQL = DBSCAN_CLUSTERS_SQL.replace(
    "\nSELECT b.series_id, b.date, CAST(pc.cluster AS INT) AS cluster",
    ",\nclusters AS (SELECT b.series_id, b.date, CAST(pc.cluster AS INT) AS cluster",
).replace(
    "FROM build_features b JOIN point_cluster pc USING (series_id, dow, month, is_weekend, hour)",
    "FROM build_features b JOIN point_cluster pc USING (series_id, dow, month, is_weekend, hour))",
) + """
SELECT s.zone, CAST(year(c.date) AS INT) AS year, count(*) AS n_days, CAST(sum(c.is_anomaly) AS BIGINT) AS n_anomalies,
  sum(c.is_anomaly) / count(*) AS anomaly_share
FROM clusters c JOIN peak_series s USING (series_id) GROUP BY ALL"""


def anomaly_hours_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the weekday and hour combinations with noise days, ranked by their number."""
    zones = common.tables(spark, root).peak_series.select(K, "zone")
    days = clustered_days(spark, root).groupBy(K, "dow", "hour").agg(F.count("*").alias("n"), F.sum("is_anomaly").alias("noise")).join(zones, K)
    counts = days.groupBy("zone", "dow", "hour").agg(F.sum("n").alias("n_days"), F.sum("noise").cast("bigint").alias("n_anomalies"))
    by_number = Window.partitionBy("zone").orderBy(F.desc("n_anomalies"))  # at most 7 x 24 rows
    return counts.where("n_anomalies > 0").select("*", (F.col("n_anomalies") / F.col("n_days")).alias("anomaly_share"), F.rank().over(by_number).alias("noise_rank"))


ANOMALY_HOURS_BY_WEEKDAY_SQL = ANOMALY_SHARE_BY_ZONE_SQL.split("\nSELECT s.zone")[0] + """
SELECT s.zone, b.dow, b.hour, count(*) AS n_days, CAST(sum(c.is_anomaly) AS BIGINT) AS n_anomalies, avg(c.is_anomaly) AS anomaly_share,
  CAST(rank() OVER (PARTITION BY s.zone ORDER BY sum(c.is_anomaly) DESC) AS INT) AS noise_rank
FROM clusters c JOIN build_features b USING (series_id, date) JOIN peak_series s USING (series_id)
GROUP BY s.zone, b.dow, b.hour HAVING sum(c.is_anomaly) > 0"""
