"""Station reading jobs: temperature extremes, validation and quantiles.

Element selection is by case-sensitive substring, as the original parsers did ('TMIN ' and
'XTMIN' select, 'tmin' does not). Values are tenths of a degree Celsius, converted to Fahrenheit
as ``v * 0.1 * 1.8 + 32.0``. A busy station is reduced by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.units import fixed_label, tenths_c_to_f
from tessera.session import scratch_path
from tessera.sources import tables
from tessera.sources.text import write_table

# The element codes a clean reading may carry, compared exactly.
KNOWN_ELEMENTS = ["TMAX", "TMIN", "TAVG", "TOBS", "PRCP", "SNOW", "SNWD"]
READING_COLUMNS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
# Rank accuracy of the quantile summaries: relative rank error 1/1000.
QUANTILE_ACCURACY = 1000


def _element(code: str):
    return F.col("element").contains(code) & F.col("value").isNotNull()


def min_temperature(readings: DataFrame, entry_type: str = "TMIN") -> DataFrame:
    """Lowest reading of ``entry_type`` per station in Fahrenheit, with a two-decimal label."""
    agg = (
        readings.where(_element(entry_type))
        .groupBy("station_id")
        .agg(F.min(tenths_c_to_f(F.col("value"))).alias("min_f"))
    )
    return agg.select("station_id", "min_f", fixed_label(F.col("min_f")).alias("label"))


MIN_TEMPERATURE_SQL = """
SELECT station_id, min(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0) AS min_f,
       printf('%.2fF', min(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0)) AS label
FROM station_readings WHERE contains(element, 'TMIN') AND value IS NOT NULL GROUP BY station_id
"""


def min_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_temperature(tables.station_readings(spark, tables_dir))


def max_temperature(readings: DataFrame, entry_type: str = "TMAX") -> DataFrame:
    """Highest reading of ``entry_type`` per station in Fahrenheit, with a two-decimal label."""
    agg = (
        readings.where(_element(entry_type))
        .groupBy("station_id")
        .agg(F.max(tenths_c_to_f(F.col("value"))).alias("max_f"))
    )
    return agg.select("station_id", "max_f", fixed_label(F.col("max_f")).alias("label"))


MAX_TEMPERATURE_SQL = """
SELECT station_id, max(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0) AS max_f,
       printf('%.2fF', max(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0)) AS label
FROM station_readings WHERE contains(element, 'TMAX') AND value IS NOT NULL GROUP BY station_id
"""


def max_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature(tables.station_readings(spark, tables_dir))


def station_temperature_range(readings: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX (Fahrenheit) per station and the days those rows cover."""
    is_min, is_max = _element("TMIN"), _element("TMAX")
    f = tenths_c_to_f(F.col("value"))
    return (
        readings.where(is_min | is_max)
        .groupBy("station_id")
        .agg(
            F.min(F.when(is_min, f)).alias("min_f"),
            F.max(F.when(is_max, f)).alias("max_f"),
            F.countDistinct("obs_date").alias("n_days"),
        )
    )


STATION_TEMPERATURE_RANGE_SQL = """
SELECT station_id,
       min(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0) FILTER (WHERE contains(element, 'TMIN')) AS min_f,
       max(CAST(value AS DOUBLE) * 0.1 * 1.8 + 32.0) FILTER (WHERE contains(element, 'TMAX')) AS max_f,
       count(DISTINCT obs_date) AS n_days
FROM station_readings
WHERE value IS NOT NULL AND (contains(element, 'TMIN') OR contains(element, 'TMAX'))
GROUP BY station_id
"""


def station_temperature_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_temperature_range(tables.station_readings(spark, tables_dir))


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """Each distinct reading once, with its number of copies and the first failed check (or null)."""
    distinct = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    reason = (
        F.when(~F.col("element").isin(KNOWN_ELEMENTS), "unknown_element")
        .when(F.col("value").isNull(), "value_missing")
        .when(F.col("q_flag").isNotNull(), "quality_flag")
    )
    return distinct.withColumn("reason", reason)


READINGS_QUARANTINE_SQL = """
SELECT station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time, count(*) AS copies,
       CASE WHEN element NOT IN ('TMAX', 'TMIN', 'TAVG', 'TOBS', 'PRCP', 'SNOW', 'SNWD') THEN 'unknown_element'
            WHEN value IS NULL THEN 'value_missing'
            WHEN q_flag IS NOT NULL THEN 'quality_flag' END AS reason
FROM station_readings
GROUP BY ALL
"""


def readings_quarantine_job(
    spark: SparkSession, tables_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Writes one copy of each clean reading to ``clean_path`` and the rejected readings with their
    reason to ``quarantine_path``; returns every distinct reading with copies and reason."""
    checked = readings_quarantine(tables.station_readings(spark, tables_dir)).persist()
    try:
        write_table(checked.where(F.col("reason").isNull()).select(*READING_COLUMNS),
                    clean_path or scratch_path(spark, "readings-clean"))
        rejected_path = quarantine_path or scratch_path(spark, "readings-quarantine")
        write_table(checked.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "copies", "reason"),
                    rejected_path)
        result_path = scratch_path(spark, "readings-checked")
        write_table(checked, result_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(result_path)


def approx_station_temperature_quantiles(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Exact count and approximate median and 90th percentile of each station's ``element`` values."""
    q = F.percentile_approx(F.col("value"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = (
        readings.where(_element(element))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select(
        "station_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_station_temperature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_station_temperature_quantiles(tables.station_readings(spark, tables_dir))


def station_monthly_temperatures(readings: DataFrame) -> DataFrame:
    """Mean daily high and low of each station and month in Fahrenheit, beside the means of the same
    calendar month over all years. A day counts once, however many clean readings it has."""
    clean = readings_quarantine(readings).where(F.col("reason").isNull())
    value = tenths_c_to_f(F.col("value"))
    days = clean.where(F.col("element").isin("TMAX", "TMIN")).groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", value)).alias("high"),
        F.min(F.when(F.col("element") == "TMIN", value)).alias("low"),
    )
    months = days.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.avg("high").alias("mean_high_f"), F.avg("low").alias("mean_low_f")
    )
    same = Window.partitionBy("station_id", F.substring("month", 5, 2))
    return months.select(
        "*", F.avg("mean_high_f").over(same).alias("normal_high_f"), F.avg("mean_low_f").over(same).alias("normal_low_f")
    )


STATION_MONTHLY_TEMPERATURES_SQL = """
WITH c AS (SELECT DISTINCT station_id, obs_date, element, value * 0.1 * 1.8 + 32.0 AS f FROM station_readings
           WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND q_flag IS NULL),
d AS (SELECT station_id, obs_date, max(f) FILTER (element = 'TMAX') AS high, min(f) FILTER (element = 'TMIN') AS low
      FROM c GROUP BY ALL),
m AS (SELECT station_id, obs_date[1:6] AS month, avg(high) AS h, avg(low) AS l FROM d GROUP BY ALL)
SELECT station_id, month, h, l, avg(h) OVER w, avg(l) OVER w FROM m WINDOW w AS (PARTITION BY station_id, month[5:6])
"""


def station_monthly_temperatures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_temperatures(tables.station_readings(spark, tables_dir))
