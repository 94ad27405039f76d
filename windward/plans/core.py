"""The cleaning, summary and fleet-scoring queries over a data directory.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the landing tables as Parquet, and returns a lazy DataFrame. Plans are
built with the session zone pinned to UTC (or the zone a query names), so
zone-less timestamp text and date columns do not depend on the caller's
session settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.functions.time import utc_date
from windward.operators import peers, quality, rollup
from windward.plans.workspace import checkpoint_root, run_folder, session_zone
from windward.sinks.partitions import stage
from windward.sinks.tables import read_table, write_table
from windward.sources.csv_ingest import require_columns
from windward.sources.tables import raw_readings

CLEANED_COLUMNS = (
    "turbine_id",
    "wind_speed",
    "wind_direction",
    "power_output_mw",
    "source_file",
    "ingested_at",
    "event_ts",
    "event_date",
)


def staged_clean(
    spark: SparkSession, raw: DataFrame, finite_only: bool = False, exact_median: bool = False
) -> DataFrame:
    """Clean ``raw`` readings with the expensive prefix computed once.

    The deduplicated, range-checked readings are staged as Parquet in the
    shared scratch folder; the per-turbine medians are computed from that
    stage (a columnar read of three columns) and staged too, so their row
    count is known before they are broadcast back. A stored file holds few days,
    so writers by day need not gather the rows again. The stage also cuts the
    lineage: a lost executor later recomputes from stored files, not from
    the raw scan and its shuffle.
    """
    folder = run_folder(spark, "clean")
    require_columns(raw)
    readings = quality.dedup_by_day(quality.keep_valid_keys(quality.parse_keys(raw)))
    valued = stage(quality.apply_value_rules(readings, finite_only=finite_only), folder, "valued")
    medians = stage(quality.lower_medians(valued, exact=exact_median), folder, "medians")
    return quality.fill_wind(valued, medians=quality.broadcast_if_bounded(medians))


def cleaned_frame(
    spark: SparkSession, data_dir: str, finite_only: bool = False, exact_median: bool = False
) -> DataFrame:
    """Cleaned readings with their provenance and ``event_date``."""
    raw = raw_readings(spark, data_dir).withColumn("ingested_at", F.current_timestamp())
    cleaned = staged_clean(spark, raw, finite_only=finite_only, exact_median=exact_median)
    return cleaned.withColumn("event_date", F.to_date("event_ts")).select(*CLEANED_COLUMNS)


def valued_frame(spark: SparkSession, data_dir: str, finite_only: bool = False) -> DataFrame:
    """Standardised readings after the bounds and the power filter, wind not
    filled: enough for aggregates that never use wind values."""
    standard = quality.standardise(raw_readings(spark, data_dir))
    return quality.apply_value_rules(standard, finite_only=finite_only)


def summary_frame(
    spark: SparkSession,
    data_dir: str,
    hours: int = 24,
    finite_only: bool = False,
    stored: bool = True,
) -> DataFrame:
    """The per-turbine period summary, by default stored once in the
    scratch folder.

    Every scoring query reads the summary at least twice (the rows and the
    per-period baseline); reading it from storage keeps the cleaned
    readings from being scanned and aggregated once per branch. A query
    that reads it once passes ``stored=False``.
    """
    summary = rollup.summarise_raw(raw_readings(spark, data_dir), hours, finite_only)
    if not stored:
        return summary
    return stage(summary, run_folder(spark, "summary"), "summary")


def scored_frame(
    spark: SparkSession,
    data_dir: str,
    hours: int = 24,
    threshold: float = peers.DEFAULT_THRESHOLD,
    finite_only: bool = False,
) -> DataFrame:
    return peers.identify_anomalies(
        summary_frame(spark, data_dir, hours, finite_only=finite_only),
        threshold,
        broadcast_max_rows=peers.MAX_BROADCAST_GROUPS,
    )


# ---------------------------------------------------------------- step queries


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its parsed event time (NULL when unparseable)."""
    with session_zone(spark, "UTC"):
        raw = raw_readings(spark, data_dir)
        return raw.select(
            "timestamp",
            quality.parse_event_time("timestamp").alias("event_ts"),
            "source_file",
            "line_number",
        )


def valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a parsed time and a non-empty trimmed id, repeats kept."""
    with session_zone(spark, "UTC"):
        keyed = quality.keep_valid_keys(quality.parse_keys(raw_readings(spark, data_dir)))
        return keyed.select(
            "turbine_id",
            "event_ts",
            "wind_speed",
            "wind_direction",
            "power_output_mw",
            "source_file",
            "line_number",
        )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per turbine and instant, by the survivor preference."""
    with session_zone(spark, "UTC"):
        keyed = quality.keep_valid_keys(quality.parse_keys(raw_readings(spark, data_dir)))
        return quality.dedup_readings(keyed).select(
            "turbine_id",
            "event_ts",
            "wind_speed",
            "wind_direction",
            "power_output_mw",
            "source_file",
        )


def standardised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardise step, column check included."""
    with session_zone(spark, "UTC"):
        return quality.standardise(raw_readings(spark, data_dir)).select(
            "turbine_id",
            "event_ts",
            "wind_speed",
            "wind_direction",
            "power_output_mw",
            "source_file",
        )


def bound_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its speed nulled outside [0, 75]."""
    raw = raw_readings(spark, data_dir)
    return raw.select(
        "source_file",
        "line_number",
        F.col("wind_speed").alias("raw_wind_speed"),
        quality.null_outside("wind_speed", *quality.SPEED_RANGE).alias("wind_speed"),
    )


def bound_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its direction nulled outside [0, 360)."""
    raw = raw_readings(spark, data_dir)
    return raw.select(
        "source_file",
        "line_number",
        F.col("wind_direction").alias("raw_wind_direction"),
        quality.null_outside("wind_direction", *quality.DIRECTION_RANGE, high_inclusive=False).alias(
            "wind_direction"
        ),
    )


def valid_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose power is at least zero (NaN and +Infinity pass)."""
    raw = raw_readings(spark, data_dir)
    return quality.keep_valid_power(raw).select("source_file", "line_number", "power_output_mw")


def finite_power_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose power is a finite number at least zero."""
    raw = raw_readings(spark, data_dir)
    return quality.keep_valid_power(raw, finite_only=True).select(
        "source_file", "line_number", "power_output_mw"
    )


def _filled(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    """Valued readings with wind filled, keeping rows a fill cannot complete.

    The valued readings and the medians are staged once, as in the full
    cleaning, so deduplication runs a single time.
    """
    folder = run_folder(spark, "fill")
    valued = stage(valued_frame(spark, data_dir), folder, "valued")
    medians = stage(quality.lower_medians(valued, exact=exact), folder, "medians")
    return quality.fill_wind(
        valued, drop_unfillable=False, medians=quality.broadcast_if_bounded(medians)
    )


def fill_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeds after the median fill (NULL when the turbine has none valid)."""
    with session_zone(spark, "UTC"):
        return _filled(spark, data_dir).select("turbine_id", "event_ts", "wind_speed")


def fill_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directions after the linear median fill."""
    with session_zone(spark, "UTC"):
        return _filled(spark, data_dir).select("turbine_id", "event_ts", "wind_direction")


def exact_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both wind columns filled with the exact lower median."""
    with session_zone(spark, "UTC"):
        return _filled(spark, data_dir, exact=True).select(
            "turbine_id", "event_ts", "wind_speed", "wind_direction"
        )


def turbine_median_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, the exact lower median speed and direction and how many
    valid values each rests on."""
    with session_zone(spark, "UTC"):
        meds = quality.lower_medians(valued_frame(spark, data_dir), exact=True)
        return meds.select(
            "turbine_id",
            F.col("median_wind_speed"),
            F.col("median_wind_direction"),
            F.col("valid_wind_speed").alias("valid_speeds"),
            F.col("valid_wind_direction").alias("valid_directions"),
        )


def drop_unfillable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines whose rows all go because a wind column has no valid value."""
    with session_zone(spark, "UTC"):
        per = valued_frame(spark, data_dir).groupBy("turbine_id").agg(
            F.count(F.lit(1)).alias("dropped_rows"),
            F.count("wind_speed").alias("_speeds"),
            F.count("wind_direction").alias("_dirs"),
        )
        no_speed = F.col("_speeds") == 0
        no_dir = F.col("_dirs") == 0
        reason = (
            F.when(no_speed & no_dir, "both").when(no_speed, "speed").when(no_dir, "direction")
        )
        return per.where(no_speed | no_dir).select(
            "turbine_id", "dropped_rows", reason.alias("reason")
        )


def published(spark: SparkSession, table: DataFrame, name: str, date: str) -> DataFrame:
    """``table`` written whole, partitioned by its date column, and read back."""
    path = f"{run_folder(spark, 'published')}/{name}"
    write_table(table, path, "parquet", [date])
    return read_table(spark, path, table.schema, "parquet")


def cleaned_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated and filled readings, ready for analysis."""
    with session_zone(spark, "UTC"):
        return published(spark, cleaned_frame(spark, data_dir), "cleaned", "event_date")


def event_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of each event-date partition of the cleaned table."""
    with session_zone(spark, "UTC"):
        dated = valued_frame(spark, data_dir).withColumn("event_date", F.to_date("event_ts"))
        per_turbine = dated.groupBy("turbine_id", "event_date").agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *rollup.valid_wind_counts(),
        )
        return rollup.keep_fillable(per_turbine).groupBy("event_date").agg(
            F.sum("n").alias("readings"),
            F.count(F.lit(1)).alias("turbines"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


# ------------------------------------------------------------- period queries


def period_assign(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Each cleaned reading with its epoch-aligned tumbling period."""
    with session_zone(spark, "UTC"):
        cleaned = cleaned_frame(spark, data_dir)
        return rollup.assign_period(cleaned, hours).select(
            "turbine_id", "event_ts", "period_start", "period_end"
        )


def turbine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power statistics per turbine and 24-hour period."""
    with session_zone(spark, "UTC"):
        summary = summary_frame(spark, data_dir, 24, stored=False)
        return published(spark, summary, "summary", "period_date")


def turbine_summary_5h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power statistics per turbine over 5-hour epoch-aligned periods."""
    with session_zone(spark, "UTC"):
        return summary_frame(spark, data_dir, 5, stored=False)


def turbine_summary_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power statistics per turbine over 168-hour epoch-aligned periods."""
    with session_zone(spark, "UTC"):
        return summary_frame(spark, data_dir, 168, stored=False)


def turbine_summary_new_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary run in the America/New_York session zone: zone-less
    text is New York time and dates are New York dates, while periods stay
    aligned to the epoch in UTC."""
    with session_zone(spark, "America/New_York"):
        return summary_frame(spark, data_dir, 24, stored=False)


def sliding_24h_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 24-hour statistics per turbine, one window per whole hour."""
    with session_zone(spark, "UTC"):
        return rollup.sliding_summary(valued_frame(spark, data_dir), 24, 1)


def missing_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine and UTC day from its first to its last reading day, how
    many of the 24 hours hold a reading.

    Readings fold first into one row per turbine and hour, which takes a
    high-rate turbine down to 24 rows a day; the calendar of days is
    generated per turbine from its own first and last day.
    """
    with session_zone(spark, "UTC"):
        hourly = valued_frame(spark, data_dir).groupBy(
            "turbine_id", rollup.bucket_start("event_ts", 1).alias("hour")
        ).agg(F.count(F.lit(1)).alias("n"), *rollup.valid_wind_counts())
        daily = rollup.keep_fillable(hourly).groupBy("turbine_id", utc_date("hour").alias("day")).agg(
            F.sum("n").alias("readings"), F.count(F.lit(1)).alias("hours_present")
        )
        span = daily.groupBy("turbine_id").agg(
            F.min("day").alias("_first"), F.max("day").alias("_last")
        )
        calendar = span.select(
            "turbine_id", F.explode(F.sequence("_first", "_last")).alias("day")
        )
        out = calendar.join(daily, ["turbine_id", "day"], "left")
        present = F.coalesce(F.col("hours_present"), F.lit(0)).cast("long")
        return out.select(
            "turbine_id",
            "day",
            F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
            present.alias("hours_present"),
            (F.lit(24) - present).cast("long").alias("hours_missing"),
        )


# ------------------------------------------------------------- fleet scoring


def turbine_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turbine-period scored against the fleet of its period."""
    with session_zone(spark, "UTC"):
        return published(spark, scored_frame(spark, data_dir), "anomalies", "period_date")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 flagged turbine-periods, oldest first."""
    with session_zone(spark, "UTC"):
        return peers.anomaly_report(scored_frame(spark, data_dir), limit=20)


def flagged_turbine_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines more than two standard deviations from the fleet, by period."""
    with session_zone(spark, "UTC"):
        scored = scored_frame(spark, data_dir)
        return scored.where("is_anomaly").select(
            "turbine_id", "period_start", "period_date", "avg_power_mw", "z_score"
        )


def fleet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine-period with its fleet mean and spread."""
    with session_zone(spark, "UTC"):
        base = peers.group_baseline(
            summary_frame(spark, data_dir), broadcast_max_rows=peers.MAX_BROADCAST_GROUPS
        )
        return base.select(
            "turbine_id", "period_start", "avg_power_mw", "fleet_avg_power_mw", "fleet_stddev_mw"
        )


def fleet_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded z-score of each turbine-period."""
    with session_zone(spark, "UTC"):
        return scored_frame(spark, data_dir).select("turbine_id", "period_start", "z_score")


def turbine_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged turbine: how often, and its first and last flagged period."""
    with session_zone(spark, "UTC"):
        return peers.anomaly_days(scored_frame(spark, data_dir))


def consecutive_anomaly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of back-to-back flagged 24-hour periods per turbine."""
    with session_zone(spark, "UTC"):
        return peers.flag_runs(scored_frame(spark, data_dir), 24)


def leave_one_out_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score against the rest of the fleet, the scored turbine excluded."""
    with session_zone(spark, "UTC"):
        scored = peers.leave_one_out(summary_frame(spark, data_dir))
        return scored.select("turbine_id", "period_start", "avg_power_mw", "z_score", "is_anomaly")


def finite_power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet scoring with NaN and infinite power rejected before the medians."""
    with session_zone(spark, "UTC"):
        scored = scored_frame(spark, data_dir, finite_only=True)
        return scored.select(
            "turbine_id",
            "period_start",
            "avg_power_mw",
            "fleet_avg_power_mw",
            "fleet_stddev_mw",
            "z_score",
            "is_anomaly",
        )


# Smallest fleet spread, in MW, that still produces a z-score.
STDDEV_FLOOR_MW = 0.01


def zscore_stddev_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet scoring that ignores spreads below 0.01 MW (rounding noise)."""
    with session_zone(spark, "UTC"):
        base = peers.group_baseline(
            summary_frame(spark, data_dir), broadcast_max_rows=peers.MAX_BROADCAST_GROUPS
        )
        scored = peers.score(base, floor=STDDEV_FLOOR_MW, inclusive_floor=True)
        return scored.select("turbine_id", "period_start", "z_score", "is_anomaly")


def iterative_fleet_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust fleet scoring that trims flagged turbines from the baseline."""
    checkpoint_root(spark)
    with session_zone(spark, "UTC"):
        return peers.iterative_trim(spark, summary_frame(spark, data_dir))


# Candidate thresholds compared by the sweep.
SWEEP_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0)


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many turbine-periods and turbines each candidate threshold flags."""
    with session_zone(spark, "UTC"):
        return peers.threshold_sweep(scored_frame(spark, data_dir), SWEEP_THRESHOLDS)


def weakest_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten turbines with the lowest mean z-score over the whole span."""
    with session_zone(spark, "UTC"):
        return peers.weakest(scored_frame(spark, data_dir), 10)


def fleet_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-level view per 24-hour period."""
    with session_zone(spark, "UTC"):
        return peers.fleet_period_stats(scored_frame(spark, data_dir))
