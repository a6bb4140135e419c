"""Temperature readings that can hardly be right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.observations import daily_temperatures

#: A reading is far off beyond so many times the usual distance, and beyond so many tenths of a degree.
MOST_SPREADS, LEAST_DISTANCE = 10, 100


def checked_readings(raw: DataFrame) -> DataFrame:
    """``(station, obs_date, element, value, usual, far_off, crossed)`` for the latest reading of each station, day and element.

    ``usual`` is the median of the station's readings of that element in that calendar month, all
    years together. ``far_off``: the distance from it is over ten times the median distance and over
    10 degrees. ``crossed``: that day's minimum is above its maximum, which marks both. Medians
    hardly move with the wrong readings that they are to find.
    """
    value = F.col("value").cast("double")
    month = Window.partitionBy("station", "element", F.substring("obs_date", 5, 2))
    day = Window.partitionBy("station", "obs_date")
    lowest, highest = (F.max(F.when(F.col("element") == x, F.col("value"))).over(day) for x in ("TMIN", "TMAX"))
    distance = F.abs(value - F.col("usual"))
    return (daily_temperatures(raw)
            .withColumn("crossed", F.coalesce(lowest > highest, F.lit(False)))
            .withColumn("usual", F.median(value).over(month))
            .withColumn("spread", F.median(distance).over(month))
            .withColumn("far_off", (distance > MOST_SPREADS * F.col("spread")) & (distance > LEAST_DISTANCE))
            .select("station", "obs_date", "element", "value", "usual", "far_off", "crossed"))


def write_checked(raw: DataFrame, path: str) -> None:
    """Write sound readings to ``<path>/readings`` and doubtful ones, with the reason, to ``<path>/doubtful``; earlier output is replaced."""
    spark, doubtful = raw.sparkSession, F.col("far_off") | F.col("crossed")
    checked_readings(raw).write.mode("overwrite").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(~doubtful).select("station", "obs_date", "element", "value").write.mode("overwrite").parquet(f"{path}/readings")
    checked.where(doubtful).write.mode("overwrite").parquet(f"{path}/doubtful")
