"""Metered hourly load: parse raw readings into a clean series per meter group.

Raw rows arrive late, out of order and revised: a later delivery of an hour
replaces the earlier one, and the repeated fall-back hour arrives as two rows
of one delivery that are summed.  The series keeps, per (group, hour), only
the rows of the latest delivery.

Both aggregation steps group by keys that start with (spid, ts), so one
exchange on (spid, ts) serves both.  Hot groups do not matter here: the
grouping key is the hour, not the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted text of a reading time: local clock, to the second.
READING_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Patterns of the meter group label, e.g.
# "ZIP 70000 residential single family aggregate, 2,527 meters".
LABEL_ZIP = r"ZIP ([0-9]{5})"
LABEL_CLASS = r"residential (.*?) aggregate"
LABEL_METERS = r"([0-9][0-9,]*) meters"

SERIES_COLUMNS = ["spid", "zip", "service_class", "meter_count", "ts", "year", "kwh", "readings",
                  "received_at"]


def reading_ts(text: Column) -> Column:
    """The reading time as a naive timestamp; null when blank or malformed."""
    return F.when(text.rlike(READING_TIME_TEXT), text.try_cast("timestamp_ntz"))


def label_fields(label: Column) -> list[Column]:
    """ZIP, service class and meter count named in a group label."""
    return [
        F.nullif(F.regexp_extract(label, LABEL_ZIP, 1), F.lit("")).alias("zip"),
        F.nullif(F.regexp_extract(label, LABEL_CLASS, 1), F.lit("")).alias("service_class"),
        F.replace(F.nullif(F.regexp_extract(label, LABEL_METERS, 1), F.lit("")), F.lit(","), F.lit(""))
        .try_cast("int").alias("meter_count"),
    ]


def with_reading_ts(raw: DataFrame) -> DataFrame:
    """Raw rows with ``ts`` parsed and ``received_at`` as a naive timestamp."""
    return raw.withColumn("ts", reading_ts(F.col("reading_time"))) \
              .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows whose reading time does not parse."""
    return with_reading_ts(raw).where(F.col("ts").isNull()).drop("ts")


def latest_delivery(parsed: DataFrame) -> DataFrame:
    """Per (spid, ts): the latest delivery's summed kWh, row count and time.

    ``parsed`` holds rows with a non-null ``ts``.
    """
    per_delivery = (parsed.repartition("spid", "ts")
                    .groupBy("spid", "ts", "received_at")
                    .agg(F.sum("kwh_value").alias("kwh"), F.count(F.lit(1)).alias("readings"),
                         F.max("group_label").alias("group_label")))
    return (per_delivery.groupBy("spid", "ts")
            .agg(F.max_by(F.struct("kwh", "readings", "group_label", "received_at"),
                          F.col("received_at")).alias("d"))
            .select("spid", "ts", "d.*"))


def series_from_latest(latest: DataFrame) -> DataFrame:
    """Add label fields and the year; order the columns of the series table."""
    return latest.select(
        "spid", *label_fields(F.col("group_label")), "ts",
        F.year("ts").alias("year"), "kwh", F.col("readings").cast("int").alias("readings"),
        "received_at").select(*SERIES_COLUMNS)


def meter_series(raw: DataFrame) -> DataFrame:
    """Clean hourly series: one row per (spid, ts), revisions applied."""
    parsed = with_reading_ts(raw).where(F.col("ts").isNotNull())
    return series_from_latest(latest_delivery(parsed))


def lateness_report(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per group and month: rows, late rows, revised hours and the largest delay."""
    parsed = with_reading_ts(raw).where(F.col("ts").isNotNull())
    delay = (F.unix_micros(F.col("received_at").cast("timestamp"))
             - F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(3.6e9)
    rows = parsed.select("spid", "ts", "received_at", delay.alias("delay"),
                         F.trunc("ts", "month").alias("month"))
    # Both aggregations group by keys that start with (spid, month).
    per_hour = (rows.repartition("spid", "month")
                .groupBy("spid", "month", "ts")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.when(F.col("delay") > late_hours, 1).otherwise(0)).alias("late_rows"),
                     F.count_distinct("received_at").alias("deliveries"),
                     F.max("delay").alias("max_delay")))
    return per_hour.groupBy("spid", "month").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.count_if(F.col("deliveries") > 1).cast("bigint").alias("revised_hours"),
        F.max("max_delay").alias("max_delay_hours"))


def duplicate_hours(raw: DataFrame) -> DataFrame:
    """Hours whose latest delivery holds more than one reading, with the values."""
    parsed = with_reading_ts(raw).where(F.col("ts").isNotNull())
    per_delivery = (parsed.repartition("spid", "ts")
                    .groupBy("spid", "ts", "received_at")
                    .agg(F.count(F.lit(1)).alias("readings"),
                         F.collect_list(F.struct("kwh_value")).alias("vals")))
    latest = (per_delivery.groupBy("spid", "ts")
              .agg(F.max_by(F.struct("readings", "vals"), F.col("received_at")).alias("d")))
    return (latest.where(F.col("d.readings") > 1)
            .select("spid", "ts", F.col("d.readings").cast("int").alias("readings"),
                    F.array_sort(F.transform("d.vals", lambda v: v["kwh_value"])).alias("kwh_values")))


def group_totals(series: DataFrame) -> DataFrame:
    """Per meter group: hours, null hours, period covered and total energy."""
    return series.groupBy("spid").agg(
        F.max("zip").alias("zip"), F.max("service_class").alias("service_class"),
        F.max("meter_count").alias("meter_count"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("kwh").isNull()).cast("bigint").alias("null_hours"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("kwh").alias("total_kwh"))


def load_percentiles(series: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate hourly-load percentiles per group and year (rank error n / accuracy)."""
    agg = (series.where(F.col("kwh").isNotNull()).groupBy("spid", "year")
           .agg(F.percentile_approx("kwh", list(quantiles), accuracy).alias("vals"),
                F.count(F.lit(1)).alias("hours")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select("spid", "year", "hours",
                       F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))).alias("z"))
            .select("spid", "year", F.col("z.q").alias("q"), F.col("z.v").alias("kwh"), "hours"))


def clock_change_report(series: DataFrame) -> DataFrame:
    """Per meter group and year: the two clock-change hours and what the series holds at each.

    Local clocks skip 02:00 on the second Sunday of March and repeat 01:00 on
    the first Sunday of November.  ``spring_hour_present`` says whether the
    series has a row at the skipped hour (it should not); ``fall_back_readings``
    is how many readings the repeated hour summed (two when both arrived).
    Dates outside the group's first and last stamp give null.  Years come from
    the series, so the report is (groups x years) rows.
    """
    years = series.groupBy("spid", "year").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    def first_sunday(month: int):
        return F.next_day(F.date_sub(F.make_date(F.col("year"), F.lit(month), F.lit(1)), 1), "Sun")

    days = years.select("spid", "year", "lo", "hi",
                        F.date_add(first_sunday(3), 7).alias("spring_forward_day"),
                        first_sunday(11).alias("fall_back_day"))

    def at(day: str, hour: int):
        return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0))

    spring = days.select("spid", "year", at("spring_forward_day", 2).alias("ts"))
    fall = days.select("spid", "year", at("fall_back_day", 1).alias("ts"))
    hours = series.select("spid", "ts", "readings")
    spring_hit = spring.join(hours, ["spid", "ts"], "left_semi").select("spid", "year", F.lit(True).alias("s_hit"))
    fall_hit = fall.join(hours, ["spid", "ts"]).select("spid", "year", F.col("readings").alias("f_readings"))
    out = days.join(spring_hit, ["spid", "year"], "left").join(fall_hit, ["spid", "year"], "left")
    spring_ts, fall_ts = at("spring_forward_day", 2), at("fall_back_day", 1)
    def in_range(ts):
        return (ts >= F.col("lo")) & (ts <= F.col("hi"))

    return out.select(
        "spid", "year", "spring_forward_day",
        F.when(in_range(spring_ts), F.coalesce(F.col("s_hit"), F.lit(False))).alias("spring_hour_present"),
        "fall_back_day",
        F.when(in_range(fall_ts), F.coalesce(F.col("f_readings"), F.lit(0))).cast("int").alias("fall_back_readings"))
