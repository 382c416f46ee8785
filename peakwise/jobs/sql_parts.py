"""Common table expressions of the DuckDB reference queries.

The reference queries restate, in plain SQL over the input tables, what
the jobs compute; the tests run both and compare. Each query is a
top-level ``*_SQL`` constant beside its job, built from these parts.
"""

# Unicode white-space class, the same text as peakwise.functions.text.WS.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


FEED_CLASSIFIED = f"""
msgs AS (SELECT * FROM peak_obs QUALIFY row_number() OVER (PARTITION BY obs_id) = 1),
stream_reg AS (SELECT series_id, start_date FROM peak_series WHERE feed = 'stream'),
classified AS (
  SELECT m.*, lower({trim_ws('m.series_id')}) AS sid,
    CASE WHEN r.series_id IS NULL THEN 'unknown_series'
         WHEN m.obs_date IS NULL THEN 'missing_date'
         WHEN m.peak_hour IS NULL THEN 'missing_hour'
         WHEN m.peak_hour NOT BETWEEN 0 AND 23 THEN 'hour_out_of_range'
         WHEN m.obs_date > CAST(m.ingested_at AS DATE) THEN 'future_date' END AS reason
  FROM msgs m LEFT JOIN stream_reg r ON r.series_id = lower({trim_ws('m.series_id')})
),
current AS (
  SELECT sid AS series_id, obs_date AS date, peak_hour AS hour, obs_id, ingested_at
  FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY sid, obs_date ORDER BY ingested_at DESC, obs_id DESC) = 1
)"""


def densify(obs: str, starts: str, prefix: str) -> str:
    """CTEs {prefix}_spine, {prefix}_gaps, {prefix}_seasonal, {prefix}_dense."""
    p = prefix
    return f"""
{p}_kept AS (
  SELECT o.series_id, o.date, o.hour, s.start_date FROM {obs} o JOIN {starts} s USING (series_id)
  WHERE o.date >= s.start_date),
{p}_bounds AS (SELECT series_id, min(start_date) AS start_date, max(date) AS last FROM {p}_kept GROUP BY series_id),
{p}_spine AS (
  SELECT series_id, CAST(unnest(generate_series(start_date, last, INTERVAL 1 DAY)) AS DATE) AS date
  FROM {p}_bounds),
{p}_gaps AS (
  SELECT s.series_id, s.date, k.hour FROM {p}_spine s LEFT JOIN {p}_kept k USING (series_id, date)),
{p}_seasonal AS (
  SELECT series_id, date, CAST(hour IS NULL AS INT) AS is_imputed,
    coalesce(hour, CAST(round_even(median(hour) OVER (PARTITION BY series_id, isodow(date), month(date)), 0) AS INT)) AS hour
  FROM {p}_gaps),
{p}_dense AS (
  SELECT series_id, date,
    coalesce(hour, CAST(round_even(median(hour) OVER (PARTITION BY series_id), 0) AS INT)) AS hour,
    is_imputed
  FROM {p}_seasonal)"""


LINES_PARSED = f"""
file_reg AS (SELECT series_id, start_date FROM peak_series WHERE feed = 'file'),
nonblank AS (
  SELECT *, {trim_ws('line')} AS stripped FROM peak_lines WHERE {trim_ws('line')} <> ''),
tok AS (
  SELECT *, regexp_split_to_array(stripped, '{WS}+') AS toks FROM nonblank),
tok2 AS (
  SELECT *, len(toks) AS n, toks[1] AS token,
    CASE WHEN len(toks) >= 2 THEN toks[2] END AS second FROM tok),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(token, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$')
      THEN try_strptime(token, '%d.%m.%Y')::DATE END AS date,
    CASE WHEN regexp_matches(second, '^[0-9]{{1,2}}$') AND CAST(second AS INT) <= 23
      THEN CAST(second AS INT) END AS hour
  FROM tok2),
lines_classified AS (
  SELECT p.*,
    CASE WHEN r.series_id IS NULL THEN 'unknown_series'
         WHEN p.date IS NULL THEN 'bad_date'
         WHEN p.n = 1 THEN 'missing_hour'
         WHEN p.hour IS NULL THEN 'bad_hour'
         WHEN p.n > 2 THEN 'extra_tokens' END AS reason,
    CASE WHEN p.date IS NULL THEN 'bad_date'
         WHEN p.n = 1 THEN 'missing_hour'
         WHEN p.hour IS NULL THEN 'bad_hour'
         WHEN p.n > 2 THEN 'extra_tokens' END AS parse_reason
  FROM parsed p LEFT JOIN file_reg r USING (series_id)),
winning AS (
  SELECT series_id, date, hour FROM lines_classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY received_at DESC, line_no DESC) = 1)"""


UNION_SERIES = (
    "WITH "
    + FEED_CLASSIFIED.strip()
    + ","
    + LINES_PARSED
    + ","
    + densify("current", "stream_reg", "st")
    + ","
    + densify("winning", "file_reg", "fl")
    + """,
union_series AS (
  SELECT series_id, date, hour, is_imputed, 'file' AS feed FROM fl_dense
  UNION ALL
  SELECT series_id, date, hour, is_imputed, 'stream' AS feed FROM st_dense)"""
)
