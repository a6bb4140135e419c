"""Weather-observation jobs.

Each ``name(spark, folder)`` function runs one job over the ``observations``
table found in ``folder`` and returns its result as a DataFrame; the
``run_*`` functions are the command-line jobs that read raw CSV files from an
input folder and write reports to an output folder.

Command line::

    python -m quarry.plans.weather station-means <input> <output>
    python -m quarry.plans.weather station-tmax-means <input> <output>
    python -m quarry.plans.weather station-series <input> <output>
    python -m quarry.plans.weather global-means <input>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import strict_long
from quarry.operators import observations as obs
from quarry.operators.feed_tables import load_feed, loaded_table
from quarry.operators.plausibility import write_checked
from quarry.operators.ranges import RANGES_SCHEMA, temperature_ranges, upsert_temperature_summaries
from quarry.operators.upserts import (SUMMARY_SCHEMA, current_readings, merge_all,
                                      stored_table, upsert_latest_observations,
                                      upsert_station_summaries)
from quarry.session import build_session, fresh_dir
from quarry.sources import reports
from quarry.sources.readers import read_observation_csv, read_table

TABLE = "observations"

# DuckDB statements over the raw ``observations`` table that state what the
# queries above return; tests compare each query with its statement.
_TEMPS = """
WITH temps AS (
  SELECT station, TRY_CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, element,
         TRY_CAST(value AS BIGINT) AS value
  FROM observations
  WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, '-?[0-9]+')
    AND TRY_CAST(value AS BIGINT) IS NOT NULL)
"""

READ_OBSERVATIONS_SQL = """
SELECT station, obs_date, element, TRY_CAST(value AS BIGINT) AS value
FROM observations
WHERE element IS NOT NULL AND regexp_full_match(value, '-?[0-9]+')
  AND TRY_CAST(value AS BIGINT) IS NOT NULL
"""

OBSERVATION_QUARANTINE_SQL = """
SELECT station, obs_date, element, value, source_file, received_at,
       CASE WHEN element IS NULL THEN 'missing_element'
            WHEN value IS NULL THEN 'missing_value' ELSE 'bad_value' END AS reason
FROM observations
WHERE element IS NULL OR value IS NULL OR NOT regexp_full_match(value, '-?[0-9]+')
   OR TRY_CAST(value AS BIGINT) IS NULL
"""

SELECT_TEMPERATURES_SQL = _TEMPS + "SELECT station, year, element, value FROM temps"

STATION_SUMMARY_SQL = _TEMPS + """
SELECT station,
       CAST(coalesce(sum(value) FILTER (WHERE element = 'TMIN'), 0) AS BIGINT) AS sum_tmin,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       CAST(coalesce(sum(value) FILTER (WHERE element = 'TMAX'), 0) AS BIGINT) AS sum_tmax,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax
FROM temps GROUP BY station
"""

STATION_MEANS_SQL = _TEMPS + """
SELECT station, avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM temps GROUP BY station
"""

STATION_TMAX_MEANS_SQL = _TEMPS + """
SELECT station, avg(value) AS mean_tmax FROM temps WHERE element = 'TMAX' GROUP BY station
"""

STATION_YEARLY_MEANS_SQL = _TEMPS + """
SELECT station, year, avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM temps GROUP BY station, year
"""

STATION_SERIES_SQL = _TEMPS + """
, yearly AS (
  SELECT station, year, avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
  FROM temps GROUP BY station, year)
SELECT station,
       list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax)
            ORDER BY year) AS series
FROM yearly GROUP BY station
"""

GLOBAL_MEANS_SQL = _TEMPS + """
SELECT avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin
FROM temps
"""

GLOBAL_MEANS_TRUNCATED_SQL = _TEMPS + """
SELECT CAST(sum(value) FILTER (WHERE element = 'TMAX')
            // count(*) FILTER (WHERE element = 'TMAX') AS BIGINT) AS mean_tmax,
       CAST(sum(value) FILTER (WHERE element = 'TMIN')
            // count(*) FILTER (WHERE element = 'TMIN') AS BIGINT) AS mean_tmin
FROM temps
"""

DISTINCT_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"

LATEST_OBSERVATIONS_SQL = """
SELECT station, obs_date, element, value, source_file, received_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY station, obs_date, element
        ORDER BY received_at DESC, value DESC NULLS LAST, source_file DESC) AS rn
      FROM observations WHERE element IS NOT NULL)
WHERE rn = 1
"""

LOAD_FEED_SQL = """
SELECT source_file, count(*) AS n_rows, count(*) FILTER (reason = 'good') AS n_good,
       count(*) FILTER (reason = 'missing_element') AS n_missing_element,
       count(*) FILTER (reason = 'missing_value') AS n_missing_value,
       count(*) FILTER (reason = 'bad_value') AS n_bad_value
FROM (SELECT source_file,
             CASE WHEN element IS NULL THEN 'missing_element' WHEN value IS NULL THEN 'missing_value'
                  WHEN regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'good'
                  ELSE 'bad_value' END AS reason
      FROM observations)
GROUP BY source_file
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH latest AS ({LATEST_OBSERVATIONS_SQL}),
readings AS (
  SELECT station, element, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
         CAST(substr(obs_date, 5, 2) AS INTEGER) AS month, TRY_CAST(value AS BIGINT) AS value
  FROM latest
  WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
    AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL),
usual AS (SELECT station, element, month, avg(value) AS usual FROM readings GROUP BY ALL),
monthly AS (SELECT station, element, year, month, avg(value) AS mean FROM readings GROUP BY ALL)
SELECT year, month, element, count(*) AS n_stations, median(mean - usual) AS anomaly
FROM monthly JOIN usual USING (station, element, month) GROUP BY year, month, element
"""

IMPLAUSIBLE_READINGS_SQL = f"""
WITH latest AS ({LATEST_OBSERVATIONS_SQL}),
readings AS (
  SELECT station, obs_date, element, substr(obs_date, 5, 2) AS month, TRY_CAST(value AS BIGINT) AS value
  FROM latest
  WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
    AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL),
medians AS (SELECT station, element, month, median(value::DOUBLE) AS usual FROM readings GROUP BY ALL),
spreads AS (SELECT station, element, month, median(abs(value::DOUBLE - usual)) AS spread
            FROM readings JOIN medians USING (station, element, month) GROUP BY ALL),
days AS (SELECT station, obs_date, max(value) FILTER (element = 'TMIN') > max(value) FILTER (element = 'TMAX') AS crossed
         FROM readings GROUP BY ALL),
checked AS (
  SELECT station, obs_date, element, value, usual,
         abs(value::DOUBLE - usual) > 10 * spread AND abs(value::DOUBLE - usual) > 100 AS far_off, coalesce(crossed, false) AS crossed
  FROM readings JOIN medians USING (station, element, month) JOIN spreads USING (station, element, month) JOIN days USING (station, obs_date))
SELECT * FROM checked WHERE far_off OR crossed
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def _temps(spark: SparkSession, folder: str) -> DataFrame:
    return obs.select_temperatures(_raw(spark, folder))


# ------------------------------------------------------------------ tables

def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every parseable row, all elements."""
    return obs.read_observations(_raw(spark, folder))


def observation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot be parsed, with the reason."""
    return obs.observation_quarantine(_raw(spark, folder))


def select_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """TMIN and TMAX readings with their year."""
    return _temps(spark, folder)


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station sums and counts of TMIN and TMAX."""
    return obs.station_summary(_temps(spark, folder))


def merge_station_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries per feed file, added per station into exact means."""
    per_file = obs.batch_summaries(_temps_with_file(spark, folder))
    return obs.merge_summaries(per_file.drop("source_file"))


def _temps_with_file(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    value = strict_long(F.col("value"))
    return (raw.where(F.col("element").isin(*obs.TEMPERATURE_ELEMENTS))
            .select("source_file", "station", "element", value.alias("value"))
            .where(F.col("value").isNotNull()))


def station_means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TMIN and TMAX per station over all years."""
    return obs.station_means(_temps(spark, folder))


def station_tmax_means_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TMAX per station, for stations that report it."""
    return obs.station_element_mean(_temps(spark, folder), "TMAX")


def station_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TMIN and TMAX per station and year."""
    return obs.station_yearly_means(_temps(spark, folder))


def station_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, its yearly means in ascending year order."""
    return obs.station_series(_temps(spark, folder))


def station_series_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the yearly station report, read back from its files."""
    path = fresh_dir(spark, "station-series-report")
    reports.write_lines(reports.station_series_lines(station_series_report(spark, folder)), path)
    return reports.read_report(spark, path)


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer or colder than usual each month was, over all stations."""
    return obs.monthly_anomalies(_raw(spark, folder))


def implausible_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures that can hardly be right; all others are written to a table of their own."""
    path = fresh_dir(spark, "checked-readings")
    write_checked(_raw(spark, folder), path)
    return spark.read.parquet(f"{path}/doubtful")


def load_observation_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed loaded into tables of readings and of rows set aside; counts per feed file."""
    store = fresh_dir(spark, "observation-feed")
    load_feed(spark, _raw(spark, folder), store)
    return loaded_table(spark, store, "files")


def global_temperature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TMAX and mean TMIN over everything."""
    return obs.global_means(_temps(spark, folder))


def global_means_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Overall means rounded toward zero to whole tenths."""
    return obs.global_means(_temps(spark, folder), truncate=True)


def station_year_order(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature rows with each station together, ordered by year."""
    return obs.station_year_order(_temps(spark, folder))


def approx_station_tmax_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median TMAX per station."""
    return obs.approx_station_median(_temps(spark, folder), "TMAX")


def approx_stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of reporting stations per year."""
    return obs.approx_stations_per_year(_temps(spark, folder))


def distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The feed without exact repeated rows."""
    return obs.distinct_observations(_raw(spark, folder))


def latest_observations(spark: SparkSession, folder: str,
                        files_per_commit: int | None = None) -> DataFrame:
    """Feed files upserted into a stored current-reading table.

    The table lives in a fresh folder below the shared checkpoint root; by
    default all pending files go into one commit.
    """
    store = fresh_dir(spark, "latest-observations")
    merge_all(upsert_latest_observations, spark, _raw(spark, folder), store, files_per_commit)
    return current_readings(spark, store)


def station_summary_upsert(spark: SparkSession, folder: str,
                           files_per_commit: int | None = 1000) -> DataFrame:
    """Feed files added, in name order, into a stored per-station summary."""
    store = fresh_dir(spark, "station-summary")
    merge_all(upsert_station_summaries, spark, _raw(spark, folder), store, files_per_commit)
    return stored_table(spark, store, SUMMARY_SCHEMA)


def station_temperature_ranges(spark: SparkSession, folder: str, files_per_commit: int | None = 1000) -> DataFrame:
    """Each station's usual temperatures by year and over all years, from stored summaries of its feed files."""
    store = fresh_dir(spark, "temperature-summaries")
    merge_all(upsert_temperature_summaries, spark, _raw(spark, folder), store, files_per_commit)
    return temperature_ranges(stored_table(spark, store, RANGES_SCHEMA))


# -------------------------------------------------------------------- jobs

def run_station_means(spark: SparkSession, input_path: str, output_path: str) -> int:
    """CSV in, ``station<TAB>min, max`` report out; returns the bad-value count.

    Selected rows whose value is not an integer are written, with their
    reason, to ``<output>/_quarantine``.
    """
    raw = read_observation_csv(spark, input_path)
    bad = (raw.where(F.col("element").isin(*obs.TEMPERATURE_ELEMENTS))
           .where(strict_long(F.col("value")).isNull())
           .withColumn("reason", F.when(F.col("value").isNull(), "missing_value")
                       .otherwise("bad_value")))
    bad.write.mode("overwrite").parquet(f"{output_path}/_quarantine")
    n_bad = spark.read.parquet(f"{output_path}/_quarantine").count()
    reports.write_lines(reports.station_means_lines(
        obs.station_means(obs.select_temperatures(raw))), f"{output_path}/report")
    return n_bad


def run_station_tmax_means(spark: SparkSession, input_path: str, output_path: str) -> None:
    raw = read_observation_csv(spark, input_path)
    reports.write_lines(reports.station_mean_lines(
        obs.station_element_mean(obs.select_temperatures(raw), "TMAX")), output_path)


def run_station_series(spark: SparkSession, input_path: str, output_path: str) -> None:
    raw = read_observation_csv(spark, input_path)
    reports.write_lines(reports.station_series_lines(
        obs.station_series(obs.select_temperatures(raw))), output_path)


def run_global_means(spark: SparkSession, input_path: str, truncate: bool = False):
    """Print and return ``(mean_tmax, mean_tmin)``."""
    row = obs.global_means(obs.select_temperatures(read_observation_csv(spark, input_path)),
                           truncate).first()
    print(f"({row['mean_tmax']}, {row['mean_tmin']})")
    return row["mean_tmax"], row["mean_tmin"]


def main(argv: list[str]) -> int:
    jobs = {"station-means": run_station_means, "station-tmax-means": run_station_tmax_means,
            "station-series": run_station_series}
    if len(argv) < 2:
        print(__doc__)
        return 2
    spark = build_session("weather")
    if argv[0] == "global-means":
        run_global_means(spark, argv[1], truncate="--truncate" in argv)
    else:
        result = jobs[argv[0]](spark, argv[1], argv[2])
        if result is not None:
            print(f"rows set aside: {result}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
