"""Queries that bring in master data and delivery records.

Registry and model data are joined to per-turbine aggregates (per period,
day or speed bin), never to raw readings, except where a rule needs a
master-data value on each reading (the power cap of the learned curve).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windward.functions.time import parse_event_time, utc_date, utc_day_start
from windward.functions.values import finite_non_negative, trim_spaces
from windward.operators import audit, curves, neighbours, peers, quality, registry, rollup
from windward.plans.core import cleaned_frame, summary_frame, valued_frame
from windward.plans.workspace import run_folder, session_zone
from windward.sinks.partitions import stage
from windward.sources import tables


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.current_registry(tables.registry(spark, data_dir))


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current registry row of every turbine, with its version count."""
    cur = _latest(spark, data_dir)
    return cur.select(
        "turbine_id",
        "site_code",
        "model_code",
        "rated_power_mw",
        "commissioned_on",
        "valid_from",
        "status",
        "versions",
    )


def unregistered_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sending valid readings that the registry does not know, with the
    registry id they probably mean (same after upper-casing and removing
    white space)."""
    with session_zone(spark, "UTC"):
        keyed = quality.keep_valid_keys(quality.parse_keys(tables.raw_readings(spark, data_dir)))
        counts = keyed.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("readings"))
        reg_ids = tables.registry(spark, data_dir).select("turbine_id").distinct()
        unknown = counts.join(reg_ids, "turbine_id", "left_anti")
        near = reg_ids.groupBy(registry.normalise_id("turbine_id").alias("_norm")).agg(
            F.min("turbine_id").alias("near_match")
        )
        out = unknown.withColumn("_norm", registry.normalise_id("turbine_id")).join(
            near, "_norm", "left"
        )
        return out.select("turbine_id", "readings", "near_match")


def capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean power per turbine as a share of its rated power then."""
    with session_zone(spark, "UTC"):
        valued = valued_frame(spark, data_dir)
        daily = valued.groupBy("turbine_id", utc_date("event_ts").alias("day")).agg(
            F.avg("power_output_mw").alias("avg_power_mw"), *rollup.valid_wind_counts()
        )
        daily = rollup.keep_fillable(daily)
        daily = daily.withColumn("_day_start", utc_day_start("day"))
        rated = registry.as_of(
            daily,
            tables.registry(spark, data_dir),
            "_day_start",
            ["rated_power_mw", "model_code"],
            ["turbine_id", "day"],
        )
        catalogue = tables.models(spark, data_dir).select(
            "model_code", F.col("rated_power_mw").alias("_model_rated")
        )
        out = rated.join(catalogue, "model_code", "left").withColumn(
            "rated_power_mw", F.coalesce("rated_power_mw", "_model_rated")
        )
        out = out.where(F.col("rated_power_mw") > 0)
        return out.select(
            "turbine_id",
            "day",
            "avg_power_mw",
            "rated_power_mw",
            (F.col("avg_power_mw") / F.col("rated_power_mw")).alias("capacity_factor"),
        )


def monthly_site_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per site and month, with an estimate for hours without readings.

    A missing turbine-hour counts as the turbine's rated power times the mean
    load of the site's other turbines in that hour. All missing turbines of an
    hour share that load, so their rated powers are summed and no row is made
    for a missing hour.
    """
    with session_zone(spark, "UTC"):
        root = run_folder(spark, "site-production")
        catalogue = tables.models(spark, data_dir).select(
            "model_code", F.col("rated_power_mw").alias("model_rated")
        )
        rated = _latest(spark, data_dir).join(catalogue, "model_code", "left").select(
            "turbine_id", "site_code", F.coalesce("rated_power_mw", "model_rated").alias("rated")
        )
        rated = stage(rated.where("rated > 0"), root, "rated")
        readings = quality.keep_valid_keys(quality.parse_keys(tables.raw_readings(spark, data_dir)))
        hourly = (
            readings.join(quality.broadcast_if_bounded(rated), "turbine_id")
            .where(F.col("power_output_mw").between(0, 2 * F.col("rated")))
            .groupBy("turbine_id", "site_code", "rated", "event_ts")
            .agg(F.min("power_output_mw").alias("power"))
            .groupBy("turbine_id", "site_code", "rated", F.date_trunc("hour", "event_ts").alias("hour"))
            .agg(F.avg("power").alias("mwh"))
            .withColumn("month", F.trunc("hour", "month"))
        )
        hourly = stage(hourly, root, "hourly")
        fleet = (
            hourly.select("turbine_id", "site_code", "rated", "month")
            .distinct()
            .groupBy(F.col("site_code").alias("site"), F.col("month").alias("in_month"))
            .agg(F.count("*").alias("turbines"), F.sum("rated").alias("fleet_rated"))
        )
        loads = hourly.groupBy("site_code", "month", "hour").agg(
            F.count("*").alias("present"),
            F.sum("mwh").alias("mwh"),
            F.sum("rated").alias("present_rated"),
            F.avg(F.col("mwh") / F.col("rated")).alias("load"),
        )
        same = F.col("site_code").eqNullSafe(F.col("site")) & (F.col("month") == F.col("in_month"))
        absent = F.when(
            F.col("present") < F.col("turbines"), F.col("fleet_rated") - F.col("present_rated")
        ).otherwise(0.0)
        hours = F.dayofmonth(F.last_day("month")) * 24
        return (
            loads.join(fleet, same)
            .groupBy("site_code", "month", "turbines")
            .agg(
                F.sum("mwh").alias("measured_mwh"),
                F.sum("present").alias("present"),
                F.sum(absent * F.col("load")).alias("estimated_mwh"),
            )
            .select(
                "site_code",
                "month",
                "turbines",
                "measured_mwh",
                (F.col("turbines") * hours - F.col("present")).alias("missing_hours"),
                "estimated_mwh",
            )
        )


def _turbine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine to model from the latest registry row; turbines without a
    model are left out."""
    return _latest(spark, data_dir).where(F.col("model_code").isNotNull()).select(
        "turbine_id", "model_code"
    )


def _staged_turbine_models(
    spark: SparkSession, data_dir: str, catalogue: DataFrame
) -> DataFrame:
    """Turbine to model and rated power, stored and size-checked so that it
    is broadcast to the reading-level join only when its row count is
    bounded; otherwise the shuffle join (with skew splitting) runs."""
    per_turbine = _turbine_models(spark, data_dir).join(catalogue, "model_code")
    staged = stage(per_turbine, run_folder(spark, "turbine-models"), "models")
    return quality.broadcast_if_bounded(staged)


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean power per model in 0.5 m/s wind-speed bins, also as a share of
    the model's rated power."""
    with session_zone(spark, "UTC"):
        std = quality.standardise(tables.raw_readings(spark, data_dir))
        partials = curves.binned_partials(curves.curve_inputs(std))
        with_model = partials.join(_turbine_models(spark, data_dir), "turbine_id")
        curve = curves.model_curve(with_model)
        catalogue = tables.models(spark, data_dir).select("model_code", "rated_power_mw")
        out = curve.join(catalogue, "model_code", "left")
        return out.select(
            "model_code",
            curves.bin_center("bin").alias("bin_center"),
            "readings",
            "avg_power_mw",
            (F.col("avg_power_mw") / F.col("rated_power_mw")).alias("normalised_power"),
        )


def _group_scores(summary: DataFrame, group: str) -> DataFrame:
    base = peers.group_baseline(
        summary,
        groups=("period_start", group),
        mean_name="_m",
        stddev_name="_s",
        broadcast_max_rows=peers.MAX_BROADCAST_GROUPS,
    )
    return peers.score(base, mean="_m", stddev="_s")


def site_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine scored against the turbines of its wind farm that period."""
    with session_zone(spark, "UTC"):
        summary = summary_frame(spark, data_dir)
        sites = _latest(spark, data_dir).select("turbine_id", "site_code")
        tagged = summary.join(sites, "turbine_id", "left").withColumn(
            "site_code", F.coalesce("site_code", F.lit("unknown"))
        )
        scored = _group_scores(tagged, "site_code")
        return scored.select("turbine_id", "period_start", "site_code", "z_score", "is_anomaly")


def nearest_neighbour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine scored against the 8 turbines nearest to it that send readings.

    Readings with NaN or infinite power are left out, as one of them would
    otherwise flag all turbines around it.
    """
    with session_zone(spark, "UTC"):
        summary = summary_frame(spark, data_dir, finite_only=True)
        points = neighbours.turbine_points(tables.registry(spark, data_dir))
        reporting = points.join(summary.select("turbine_id").distinct(), "turbine_id", "left_semi")
        nearest = neighbours.nearest_turbines(reporting, run_folder(spark, "neighbours"))
        return neighbours.score_against_neighbours(summary, nearest)


def model_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine scored against turbines of the same model that period,
    the model taken from the registry row valid at the period start."""
    with session_zone(spark, "UTC"):
        summary = summary_frame(spark, data_dir)
        tagged = registry.as_of(
            summary,
            tables.registry(spark, data_dir),
            "period_start",
            ["model_code"],
            ["turbine_id", "period_start"],
        ).withColumn("model_code", F.coalesce("model_code", F.lit("unknown")))
        scored = _group_scores(tagged, "model_code")
        return scored.select("turbine_id", "period_start", "model_code", "z_score", "is_anomaly")


def silent_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active registered turbines with no cleaned reading in a period that
    other turbines reported in.

    Each active turbine's candidate periods are generated from the span of
    reporting periods (two scalars read back to the driver), kept where
    some turbine reported, and removed where the turbine itself did.
    """
    with session_zone(spark, "UTC"):
        summary = summary_frame(spark, data_dir).select("turbine_id", "period_start")
        periods = summary.select("period_start").distinct()
        bounds = periods.agg(F.min("period_start"), F.max("period_start")).first()
        active = _latest(spark, data_dir).where(F.col("status") == "active").select("turbine_id")
        if bounds is None or bounds[0] is None:
            return active.select("turbine_id", F.lit(None).cast("timestamp").alias("period_start")).limit(0)
        first, last = bounds
        calendar = active.select(
            "turbine_id",
            F.explode(
                F.sequence(
                    F.lit(first).cast("timestamp"),
                    F.lit(last).cast("timestamp"),
                    F.expr("INTERVAL 24 HOURS"),
                )
            ).alias("period_start"),
        )
        candidates = calendar.join(periods, "period_start", "left_semi")
        return candidates.join(summary, ["turbine_id", "period_start"], "left_anti").select(
            "turbine_id", "period_start"
        )


def file_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file: claimed line count of its latest delivery versus
    distinct lines received."""
    dl = tables.deliveries(spark, data_dir)
    per_file = dl.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("line_count", "landed_at").alias("claimed_lines"),
    )
    received = tables.readings_table(spark, data_dir).groupBy("source_file").agg(
        F.count_distinct("line_number").alias("received_lines")
    )
    out = per_file.join(received, "source_file", "left").withColumn(
        "received_lines", F.coalesce("received_lines", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("received_lines") == 0, "missing")
        .when(F.col("claimed_lines").isNull(), "unknown")
        .when(F.col("claimed_lines") == F.col("received_lines"), "ok")
        .otherwise("mismatch")
    )
    return out.select(
        "source_file", "deliveries", "claimed_lines", "received_lines", status.alias("status")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, and how many lines they repeat."""
    dl = tables.deliveries(spark, data_dir)
    repeated = (
        dl.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("deliveries") > 1)
    )
    lines = tables.readings_table(spark, data_dir).groupBy("source_file").agg(
        (F.count(F.lit(1)) - F.count_distinct("line_number")).alias("repeated_lines")
    )
    out = repeated.join(lines, "source_file", "left").withColumn(
        "repeated_lines", F.coalesce("repeated_lines", F.lit(0)).cast("long")
    )
    return out.select(
        "source_file", "deliveries", "first_landed_at", "last_landed_at", "repeated_lines"
    )


# The date folder of a landing-zone file: ``.../yyyy-MM-dd/<name>``.
FILE_DATE_PATTERN = r"/(\d{4}-\d{2}-\d{2})/[^/]*$"


def delivery_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway and UTC landing day: files first landed, redeliveries, and
    hours from the end of each file's data day to its first landing.

    A file's data day is the date folder in its path; it is complete at the
    following midnight UTC, so latency is measured from then. Redeliveries
    are later deliveries of a file that had already landed. Median and
    maximum latency come from one grouped pass with a mergeable quantile
    sketch.
    """
    with session_zone(spark, "UTC"):
        dl = tables.deliveries(spark, data_dir).select(
            "source_file",
            "gateway",
            "landed_at",
            F.try_to_date(F.regexp_extract("source_file", FILE_DATE_PATTERN, 1)).alias("_day"),
        )
        first = F.row_number().over(
            Window.partitionBy("source_file").orderBy(F.col("landed_at").asc(), F.col("gateway").asc())
        )
        ranked = dl.withColumn("_n", first)
        ready = utc_day_start(F.date_add("_day", 1))
        hours = (F.unix_micros("landed_at") - F.unix_micros(ready)) / F.lit(3_600_000_000)
        rows = ranked.withColumn("_hours", F.when(F.col("_n") == 1, hours))
        return rows.groupBy("gateway", utc_date("landed_at").alias("landing_day")).agg(
            F.count_if(F.col("_n") == 1).alias("files"),
            F.count_if(F.col("_n") > 1).alias("redeliveries"),
            F.percentile_approx("_hours", 0.5, 10000).alias("median_latency_hours"),
            F.max("_hours").alias("max_latency_hours"),
        )


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that came in a file dated after their own UTC day."""
    with session_zone(spark, "UTC"):
        raw = tables.readings_table(spark, data_dir)
        rows = raw.select(
            "source_file",
            utc_date(parse_event_time("timestamp")).alias("event_date"),
            F.try_to_date(F.regexp_extract("source_file", FILE_DATE_PATTERN, 1)).alias("_file_date"),
            trim_spaces("turbine_id").alias("_id"),
        )
        late = rows.where(F.col("_file_date") > F.col("event_date")).withColumn(
            "days_late", F.datediff("_file_date", "event_date")
        )
        landed = tables.deliveries(spark, data_dir).groupBy("source_file").agg(
            F.max("landed_at").alias("_landed")
        )
        joined = late.join(landed, "source_file", "left")
        return joined.groupBy("event_date", "days_late").agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.when(F.length("_id") > 0, F.col("_id"))).alias("turbines"),
            F.max("_landed").alias("max_landed_at"),
        )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine instants received more than once, and whether copies disagree.

    Copies disagree when some value column holds a NULL beside a value, or
    two different values (NaN equals NaN). Both tests are per-column
    counts, minima and maxima. The readings are dealt out by key first:
    partial results would be larger than the readings, as few have copies,
    and the distinct count of files would shuffle them a second time.
    """
    with session_zone(spark, "UTC"):
        keyed = quality.keep_valid_keys(quality.parse_keys(tables.raw_readings(spark, data_dir)))
        values = (quality.SPEED, quality.DIRECTION, quality.POWER)
        keyed = keyed.select("turbine_id", "event_ts", "source_file", *values).repartition("turbine_id", "event_ts")
        aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")]
        for c in values:
            aggs += [
                F.count(c).alias(f"_n_{c}"),
                F.min(c).alias(f"_lo_{c}"),
                F.max(c).alias(f"_hi_{c}"),
            ]
        per = keyed.groupBy("turbine_id", "event_ts").agg(*aggs)
        differs = F.lit(False)
        for c in values:
            n = F.col(f"_n_{c}")
            mixed_nulls = (n > 0) & (n < F.col("copies"))
            differs = differs | mixed_nulls | F.coalesce(
                F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), F.lit(False)
            )
        return per.where(F.col("copies") > 1).select(
            "turbine_id", "event_ts", "copies", "files", differs.alias("conflicting")
        )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, how many lines each cleaning rule rejected or altered."""
    with session_zone(spark, "UTC"):
        annotated = audit.annotate_rejections(tables.raw_readings(spark, data_dir), turbine_level=False)
        return audit.quality_report(annotated)


def quarantine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    annotated = audit.annotate_rejections(tables.raw_readings(spark, data_dir))
    return annotated.where(F.col("reason").isNotNull()).select(
        "timestamp",
        "turbine_id",
        "wind_speed",
        "wind_direction",
        F.col("power_output_mw").alias("power_output"),
        "source_file",
        "line_number",
        "reason",
    )


def rejected_readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw line with its reason, stored partitioned by reason
    and read back."""
    with session_zone(spark, "UTC"):
        rejected = quarantine_frame(spark, data_dir)
        path = run_folder(spark, "quarantine")
        rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
        stored = spark.read.schema(rejected.schema).parquet(path)
        return stored.select(*rejected.columns)


def approx_active_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting turbines per UTC day (HyperLogLog++)."""
    with session_zone(spark, "UTC"):
        keyed = quality.keep_valid_keys(quality.parse_keys(tables.raw_readings(spark, data_dir)))
        return keyed.groupBy(utc_date("event_ts").alias("day")).agg(
            F.approx_count_distinct("turbine_id", rsd=0.01).alias("active_turbines"),
            F.count(F.lit(1)).alias("readings"),
        )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of finite power per turbine and
    UTC day, from mergeable sketches (cheap for a high-rate turbine)."""
    with session_zone(spark, "UTC"):
        finite = F.when(finite_non_negative("power_output_mw"), F.col("power_output_mw"))
        per = valued_frame(spark, data_dir).groupBy(
            "turbine_id", utc_date("event_ts").alias("day")
        ).agg(
            F.count(finite).alias("readings"),
            F.percentile_approx(finite, [0.5, 0.9], 10000).alias("_q"),
            *rollup.valid_wind_counts(),
        )
        per = rollup.keep_fillable(per).where("readings > 0")
        return per.select(
            "turbine_id",
            "day",
            "readings",
            F.col("_q")[0].alias("p50_power_mw"),
            F.col("_q")[1].alias("p90_power_mw"),
        )


# Readings before this instant train the learned power curve; later ones test it.
CURVE_TRAIN_END = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _capped_curve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised readings with the turbine's model and rated power, speed
    in [0, 75] and power between 0 and twice the rated power."""
    std = quality.standardise(tables.raw_readings(spark, data_dir))
    catalogue = tables.models(spark, data_dir).select("model_code", "rated_power_mw")
    rows = std.join(_staged_turbine_models(spark, data_dir, catalogue), "turbine_id")
    low, high = quality.SPEED_RANGE
    s, p = F.col(quality.SPEED), F.col(quality.POWER)
    return rows.where(
        (s >= low) & (s <= high) & (p >= 0) & (p <= F.lit(2.0) * F.col("rated_power_mw"))
    )


def learned_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each model's binned power curve before 1 March 2026 and measure
    its error on later readings against predicting the training mean.

    Both errors come from per-bin partial sums: sum((p - c)^2) is
    ss - 2 c s + n c^2 for a constant prediction c within a bin.
    """
    with session_zone(spark, "UTC"):
        rows = _capped_curve_inputs(spark, data_dir).withColumn(
            "_train", F.col("event_ts") < F.lit(CURVE_TRAIN_END)
        )
        p = F.col(quality.POWER)
        partials = rows.groupBy("model_code", curves.speed_bin().alias("bin"), "_train").agg(
            F.count(F.lit(1)).alias("n"), F.sum(p).alias("s"), F.sum(p * p).alias("ss")
        )
        train = partials.where("_train")
        curve = train.groupBy("model_code", "bin").agg((F.sum("s") / F.sum("n")).alias("_c"))
        means = train.groupBy("model_code").agg((F.sum("s") / F.sum("n")).alias("_mean"))
        test = partials.where(~F.col("_train")).join(means, "model_code", "left").join(
            curve, ["model_code", "bin"], "left"
        )
        c = F.coalesce(F.col("_c"), F.col("_mean"))
        sq_curve = F.col("ss") - F.lit(2.0) * c * F.col("s") + F.col("n") * c * c
        m = F.col("_mean")
        sq_base = F.col("ss") - F.lit(2.0) * m * F.col("s") + F.col("n") * m * m
        per = test.groupBy("model_code").agg(
            F.sum("n").alias("test_rows"),
            F.sum(sq_base).alias("_eb"),
            F.sum(sq_curve).alias("_ec"),
        )
        n = F.col("test_rows")
        return per.select(
            "model_code",
            "test_rows",
            *(
                F.when(F.col(e).isNotNull(), F.sqrt(F.greatest(F.col(e), F.lit(0.0)) / n)).alias(name)
                for e, name in (("_eb", "baseline_rmse_mw"), ("_ec", "rmse_mw"))
            ),
        )


# A turbine-day is flagged when it delivers less than this share of what
# its model's curve expects at the measured wind.
RESIDUAL_RATIO_LIMIT = 0.7
RESIDUAL_MIN_READINGS = 6
RESIDUAL_MIN_EXPECTED_MW = 0.1
# Readings above this multiple of the rated power are physically impossible
# (logger faults) and are left out of curves and daily levels.
PLAUSIBLE_RATED_MULTIPLE = 2.0


def _plausible_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings of turbines with a known model, with power between 0
    and twice the model's rated power, tagged with model and rated power."""
    catalogue = tables.models(spark, data_dir).select("model_code", "rated_power_mw")
    per_turbine = _staged_turbine_models(spark, data_dir, catalogue)
    rows = cleaned_frame(spark, data_dir).join(per_turbine, "turbine_id")
    p = F.col("power_output_mw")
    return rows.where(
        (p >= 0) & (p <= F.lit(PLAUSIBLE_RATED_MULTIPLE) * F.col("rated_power_mw"))
    )


def power_residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-days whose output falls well short of the model's learned curve.

    The curve is the model's mean power per 0.5 m/s bin over the plausible
    readings of the whole fleet with a measured, not a filled, wind speed; a day's expected power is the
    curve value of each of its readings, averaged. Days delivering less
    than 70% of that, with at least 6 readings and an expectation of at
    least 0.1 MW, are flagged.
    """
    with session_zone(spark, "UTC"):
        rows = _capped_curve_inputs(spark, data_dir)
        partials = curves.binned_partials(
            rows, [utc_date("event_ts").alias("day"), "model_code"]
        )
        curve = curves.model_curve(partials).select(
            "model_code", "bin", F.col("avg_power_mw").alias("_c")
        )
        # models x speed bins: bounded by the catalogue and the 75 m/s cap
        scored = partials.join(F.broadcast(curve), ["model_code", "bin"])
        daily = scored.groupBy("turbine_id", "day", "model_code").agg(
            F.sum("n").alias("readings"),
            (F.sum("s") / F.sum("n")).alias("avg_power_mw"),
            (F.sum(F.col("n") * F.col("_c")) / F.sum("n")).alias("expected_power_mw"),
        )
        ratio = F.when(
            F.col("expected_power_mw") > 0, F.col("avg_power_mw") / F.col("expected_power_mw")
        )
        out = daily.withColumn("performance_ratio", ratio)
        flag = (
            (F.col("readings") >= RESIDUAL_MIN_READINGS)
            & (F.col("expected_power_mw") >= RESIDUAL_MIN_EXPECTED_MW)
            & (F.col("performance_ratio") < RESIDUAL_RATIO_LIMIT)
        )
        return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False))).select(
            "turbine_id",
            "day",
            "model_code",
            "readings",
            "avg_power_mw",
            "expected_power_mw",
            "performance_ratio",
            "is_anomaly",
        )


def degradation_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines whose output relative to the fleet dropped lastingly, and
    the day the lower level began.

    Each turbine-day is its capacity factor (mean plausible power over the
    model's rated power); the day's fleet level is the median capacity
    factor over turbines, which one faulty logger cannot move. The daily
    ratio to that level is split per turbine where the drop is clearest.
    """
    with session_zone(spark, "UTC"):
        rows = _plausible_cleaned(spark, data_dir)
        daily = rows.groupBy("turbine_id", utc_date("event_ts").alias("day")).agg(
            (F.avg("power_output_mw") / F.first("rated_power_mw")).alias("cf")
        )
        fleet = daily.groupBy("day").agg(F.percentile_approx("cf", 0.5, 10000).alias("_fleet"))
        ratio = daily.join(fleet, "day").where(F.col("_fleet") > 0).select(
            "turbine_id", "day", (F.col("cf") / F.col("_fleet")).alias("ratio")
        )
        return curves.change_points(ratio)
