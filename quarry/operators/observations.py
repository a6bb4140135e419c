"""Daily weather observations: parsing, temperature selection and statistics.

Input rows carry ``station, obs_date, element, value`` as text (plus flags and
arrival columns for the raw feed). Every statistic is a sum and a count per
group, so Spark aggregates each partition before the shuffle: a station that
holds a third of all rows still sends one partial row per task, and the result
does not depend on how rows are split into files or partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import strict_long, year_of

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def read_observations(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings ``(station, obs_date, element, value bigint)``.

    Keeps rows with an element and a value that is an optional minus sign and
    digits fitting 64 bits; every element is kept, text unchanged. With
    ``strict=True`` the job fails on the first row that cannot be parsed.
    """
    value = strict_long(F.col("value"))
    if strict:
        value = F.when(F.col("element").isNull() | value.isNull(),
                       F.raise_error(F.concat(F.lit("unparseable observation: "),
                                              F.to_json(F.struct("station", "obs_date", "element", "value")))))\
            .otherwise(value)
    return (raw.select("station", "obs_date", "element", value.alias("value"))
            .where(F.col("element").isNotNull() & F.col("value").isNotNull()))


def quarantine_reason() -> F.Column:
    """Why a raw row cannot be parsed, or null when it can."""
    return (F.when(F.col("element").isNull(), F.lit("missing_element"))
            .when(F.col("value").isNull(), F.lit("missing_value"))
            .when(strict_long(F.col("value")).isNull(), F.lit("bad_value")))


def observation_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that fail parsing, unchanged, each with its reason."""
    return (raw.select("station", "obs_date", "element", "value", "source_file",
                       "received_at", quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def select_temperatures(raw: DataFrame, elements=TEMPERATURE_ELEMENTS) -> DataFrame:
    """Readings of the named elements (exact, case-sensitive) with their year.

    ``(station, year int, element, value bigint)``; flags are not consulted and
    repeats are kept.
    """
    value = strict_long(F.col("value"))
    return (raw.where(F.col("element").isin(*elements))
            .select("station", year_of(F.col("obs_date")).alias("year"), "element",
                    value.alias("value"))
            .where(F.col("value").isNotNull()))


def _sum_of(element: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("element") == element, F.col("value"))),
                      F.lit(0).cast("bigint"))


def _count_of(element: str) -> F.Column:
    return F.count_if(F.col("element") == element)


def _mean_of(element: str) -> F.Column:
    return F.avg(F.when(F.col("element") == element, F.col("value")))


def station_summary(temps: DataFrame, keys=("station",)) -> DataFrame:
    """Sums and counts of TMIN and TMAX per key, storable and additive.

    ``(keys..., sum_tmin, n_tmin, sum_tmax, n_tmax)`` as exact 64-bit
    integers; a sum is 0 when its count is 0.
    """
    return temps.groupBy(*keys).agg(
        _sum_of("TMIN").alias("sum_tmin"), _count_of("TMIN").alias("n_tmin"),
        _sum_of("TMAX").alias("sum_tmax"), _count_of("TMAX").alias("n_tmax"))


def add_summaries(*summaries: DataFrame) -> DataFrame:
    """Add station summaries of separate batches into one summary."""
    union = reduce(lambda a, b: a.unionByName(b), summaries)
    return union.groupBy("station").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sum_tmin", "n_tmin", "sum_tmax", "n_tmax")])


def summary_means(summary: DataFrame) -> DataFrame:
    """Exact means from a summary; null where the count is 0."""
    return summary.select(
        "station",
        F.try_divide(F.col("sum_tmin").cast("double"), F.col("n_tmin")).alias("mean_tmin"),
        F.try_divide(F.col("sum_tmax").cast("double"), F.col("n_tmax")).alias("mean_tmax"))


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine batch summaries into exact per-station means."""
    return summary_means(add_summaries(*summaries))


def batch_summaries(temps: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """One summary per (batch, station): what a per-file job would store."""
    return station_summary(temps, keys=(batch_col, "station"))


def station_means(temps: DataFrame) -> DataFrame:
    """``(station, mean_tmin, mean_tmax)``: a station with either element appears."""
    return temps.groupBy("station").agg(_mean_of("TMIN").alias("mean_tmin"),
                                        _mean_of("TMAX").alias("mean_tmax"))


def station_element_mean(temps: DataFrame, element: str = "TMAX") -> DataFrame:
    """Mean of one element per station; stations without it are absent."""
    column = f"mean_{element.lower()}"
    return (temps.where(F.col("element") == element)
            .groupBy("station").agg(F.avg("value").alias(column)))


def station_yearly_means(temps: DataFrame) -> DataFrame:
    """``(station, year, mean_tmin, mean_tmax)`` for every station-year with data."""
    return temps.groupBy("station", "year").agg(_mean_of("TMIN").alias("mean_tmin"),
                                                _mean_of("TMAX").alias("mean_tmax"))


def station_series(temps: DataFrame) -> DataFrame:
    """One row per station with its yearly means in ascending year order.

    The list holds one entry per year with data, so its length is bounded by
    the number of years, never by the number of readings.
    """
    yearly = station_yearly_means(temps)
    return yearly.groupBy("station").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("year"), F.col("mean_tmin"), F.col("mean_tmax")))).alias("series"))


def global_means(temps: DataFrame, truncate: bool = False) -> DataFrame:
    """Means over all stations and days: ``(mean_tmax, mean_tmin)``.

    Sums are exact (decimal accumulation, so values beyond 32 or even 64 bits
    never overflow). ``truncate=True`` returns the quotients rounded toward
    zero as whole tenths, the way the original job printed them.
    """
    def exact_sum(element):
        return F.sum(F.when(F.col("element") == element, F.col("value")).cast("decimal(38,0)"))

    agg = temps.agg(exact_sum("TMAX").alias("s_tmax"), _count_of("TMAX").alias("n_tmax"),
                    exact_sum("TMIN").alias("s_tmin"), _count_of("TMIN").alias("n_tmin"))
    if truncate:
        def quotient(s, n):
            return F.when(F.col(n) > 0, F.expr(f"{s} div {n}")).cast("bigint")
    else:
        def quotient(s, n):
            return F.try_divide(F.col(s).cast("double"), F.col(n))
    return agg.select(quotient("s_tmax", "n_tmax").alias("mean_tmax"),
                      quotient("s_tmin", "n_tmin").alias("mean_tmin"))


def station_year_order(temps: DataFrame) -> DataFrame:
    """Rows arranged so each station's rows lie together, ordered by year.

    A global range sort on (station, year, obs_date-free tie keys): unlike a
    hash partitioning on station, a station with a third of all rows is
    spread over several consecutive partitions by year instead of one task.
    """
    return temps.orderBy("station", "year", "element", "value")


def approx_station_median(temps: DataFrame, element: str = "TMAX",
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median of one element per station (rank error 1/accuracy)."""
    column = f"median_{element.lower()}"
    return (temps.where(F.col("element") == element)
            .groupBy("station")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias(column)))


def approx_stations_per_year(temps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stations reporting each year (HyperLogLog++)."""
    return temps.groupBy("year").agg(
        F.approx_count_distinct("station", rsd).alias("n_stations"))


def distinct_observations(raw: DataFrame) -> DataFrame:
    """Exact repeated rows removed; any difference in any column keeps both."""
    return raw.dropDuplicates()


OBSERVATION_KEY = ("station", "obs_date", "element")
LATEST_COLUMNS = ("station", "obs_date", "element", "value", "source_file", "received_at")


def latest_readings(rows: DataFrame) -> DataFrame:
    """The most recently received row per (station, obs_date, element).

    Ties on ``received_at`` go to the greatest value text, null last. The rule
    is a max over a struct, so it is associative and commutative: partial
    aggregation absorbs a key that repeats many times, and merging feed files
    in any order or more than once gives the same table.
    """
    best = F.max(F.struct(F.col("received_at"), F.col("value").isNotNull().alias("has_value"),
                          F.col("value"), F.col("source_file")))
    return (rows.where(F.col("element").isNotNull())
            .groupBy(*OBSERVATION_KEY).agg(best.alias("_b"))
            .select(*OBSERVATION_KEY, F.col("_b.value").alias("value"),
                    F.col("_b.source_file").alias("source_file"),
                    F.col("_b.received_at").alias("received_at")))


def daily_temperatures(raw: DataFrame) -> DataFrame:
    """``(station, obs_date, element, value)``: the latest minimum and maximum temperature per station and day.

    Rows whose date isn't a real day or whose latest value isn't an integer are left out.
    """
    date = F.col("obs_date")
    real_day = date.rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp(date, F.lit("yyyyMMdd")).isNotNull()
    return (latest_readings(raw.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & real_day))
            .select(*OBSERVATION_KEY, strict_long(F.col("value")).alias("value")).where(F.col("value").isNotNull()))


def monthly_anomalies(raw: DataFrame) -> DataFrame:
    """``(year, month, element, n_stations, anomaly)``: departures from what is usual, over all stations.

    Uses the latest reading per station, day and element. A station's usual value is
    its mean in that calendar month over all years; ``anomaly`` is the median of the
    stations' departures from it, so a station counts once however often it reports.
    Rows whose date isn't a real day or whose value isn't an integer are left out.
    """
    date = F.col("obs_date")
    readings = daily_temperatures(raw).select(
        "station", "element", F.substring(date, 1, 4).try_cast("int").alias("year"),
        F.substring(date, 5, 2).try_cast("int").alias("month"), F.col("value").cast("double").alias("value"))
    months = readings.groupBy("station", "element", "year", "month").agg(
        F.sum("value").alias("total"), F.count("*").alias("n"))
    years = Window.partitionBy("station", "element", "month")
    usual = F.sum("total").over(years) / F.sum("n").over(years)
    return (months.select("year", "month", "element", (F.col("total") / F.col("n") - usual).alias("departure"))
            .groupBy("year", "month", "element")
            .agg(F.count("*").alias("n_stations"), F.median("departure").alias("anomaly")))
