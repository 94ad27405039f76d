"""Peer comparison: fleet baselines, z-scores, flags and reports.

A baseline is the unweighted mean and sample stddev of the turbine means
in the same period (and, for site or model baselines, the same group),
the scored turbine included. Baselines are computed as a grouped
aggregate and joined back on the period keys instead of a window over
each period, so no task has to hold a whole period's turbines. The
aggregate side has one row per period (and group); on stored summaries it
is counted and broadcast within a bound, otherwise adaptive execution
chooses the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windward.functions.values import guarded_zscore
from windward.operators.quality import KEY, broadcast_if_bounded
from windward.operators.rollup import SUMMARY_COLUMNS
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

DEFAULT_THRESHOLD = 2.0
PERIOD = ("period_start",)


def check_threshold(threshold: float) -> float:
    t = float(threshold)
    if not t > 0:  # also rejects NaN
        raise ValueError(f"z-score threshold must be positive, got {threshold!r}")
    return t


def group_baseline(
    summary: DataFrame,
    groups: Sequence[str] = PERIOD,
    value: str = "avg_power_mw",
    mean_name: str = "fleet_avg_power_mw",
    stddev_name: str = "fleet_stddev_mw",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Attach the mean and sample stddev of ``value`` over each group.

    Every member weighs the same whatever its reading count; the stddev is
    NULL for a group of one, and one NaN mean makes both NaN. With
    ``broadcast_max_rows`` the per-group table is counted first and
    broadcast only within that bound (use it on stored summaries, where the
    count is a cheap scan).
    """
    stats = summary.groupBy(*groups).agg(
        F.avg(value).alias(mean_name), F.stddev_samp(value).alias(stddev_name)
    )
    if broadcast_max_rows is not None:
        stats = broadcast_if_bounded(stats, broadcast_max_rows)
    return summary.join(stats, on=list(groups), how="inner")


def score(
    df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    value: str = "avg_power_mw",
    mean: str = "fleet_avg_power_mw",
    stddev: str = "fleet_stddev_mw",
    floor: float = 0.0,
    inclusive_floor: bool = False,
) -> DataFrame:
    """Guarded z-score and the two-sided, strict flag ``|z| > threshold``."""
    z = guarded_zscore(value, mean, stddev, floor=floor, inclusive_floor=inclusive_floor)
    return df.withColumn("z_score", z).withColumn(
        "is_anomaly", F.abs(F.col("z_score")) > F.lit(float(threshold))
    )


# Largest per-period baseline table broadcast after counting it.
MAX_BROADCAST_GROUPS = 1_000_000


def identify_anomalies(
    summary: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Every summary row with its fleet baseline, z-score and flag."""
    check_threshold(threshold)
    scored = score(group_baseline(summary, broadcast_max_rows=broadcast_max_rows), threshold)
    return scored.select(
        *SUMMARY_COLUMNS, "fleet_avg_power_mw", "fleet_stddev_mw", "z_score", "is_anomaly"
    )


def anomaly_report(anomalies: DataFrame, limit: int | None = 20) -> DataFrame:
    """Flagged rows, oldest period first then by id; the first ``limit``.

    With a limit this plans as a single top-k (``TakeOrderedAndProject``),
    which keeps only ``limit`` rows per task.
    """
    flagged = anomalies.where(F.col("is_anomaly")).select(
        "turbine_id",
        "period_start",
        "period_end",
        "avg_power_mw",
        "fleet_avg_power_mw",
        "fleet_stddev_mw",
        "z_score",
    ).orderBy(F.col("period_start").asc(), F.col("turbine_id").asc())
    return flagged.limit(limit) if limit is not None else flagged


def leave_one_out(
    summary: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    groups: Sequence[str] = PERIOD,
    value: str = "avg_power_mw",
) -> DataFrame:
    """z-score against the other members of the group, the scored one left out.

    The mean and stddev of "everyone but me" are merged from two running
    aggregates, the members before and the members after in id order,
    with the parallel-variance formula. Running frames are linear in the
    group size, so no pairs are formed. ``z_score`` is NULL when fewer than
    two others remain or their stddev is zero.
    """
    check_threshold(threshold)
    before = Window.partitionBy(*groups).orderBy(F.col(KEY).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = Window.partitionBy(*groups).orderBy(F.col(KEY).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    x = F.col(value)
    parts = summary.select(
        *summary.columns,
        F.count(x).over(before).alias("_na"),
        F.avg(x).over(before).alias("_ma"),
        (F.var_pop(x).over(before) * F.count(x).over(before)).alias("_qa"),
        F.count(x).over(after).alias("_nb"),
        F.avg(x).over(after).alias("_mb"),
        (F.var_pop(x).over(after) * F.count(x).over(after)).alias("_qb"),
        F.least(F.min(x).over(before), F.min(x).over(after)).alias("_low"),
        F.greatest(F.max(x).over(before), F.max(x).over(after)).alias("_high"),
    )
    na, nb = F.col("_na"), F.col("_nb")
    ma = F.coalesce(F.col("_ma"), F.lit(0.0))
    mb = F.coalesce(F.col("_mb"), F.lit(0.0))
    qa = F.coalesce(F.col("_qa"), F.lit(0.0))
    qb = F.coalesce(F.col("_qb"), F.lit(0.0))
    n = na + nb
    delta = mb - ma
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * nb / n)
    m2 = F.when((na == 0) | (nb == 0), qa + qb).otherwise(qa + qb + delta * delta * na * nb / n)
    # Rounding must not give equal values a spread; NaN and infinite ones have none to tell.
    equal = (F.col("_low") == F.col("_high")) & (F.abs("_high") < float("inf"))
    m2 = F.when(equal, 0.0).otherwise(m2)
    sd = F.when(n >= 2, F.sqrt(m2 / (n - 1)))
    z = F.when(sd > 0, (x - mean) / sd)
    out = parts.withColumn("others_mean", mean).withColumn("others_stddev", sd).withColumn(
        "z_score", z
    )
    out = out.withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False))
    )
    return out.drop("_na", "_ma", "_qa", "_nb", "_mb", "_qb", "_low", "_high")


def flag_runs(scored: DataFrame, hours: int = 24) -> DataFrame:
    """Runs of back-to-back flagged periods per turbine.

    Gaps and islands: among flagged rows, ``period index - row number`` is
    constant within a run. A period without a row, or with a row that is
    not flagged, breaks the run. The window holds one turbine's flagged
    periods only, a few per turbine.
    """
    width = hours * 3_600_000_000
    flagged = scored.where(F.col("is_anomaly")).withColumn(
        "_idx", F.floor(F.unix_micros("period_start") / F.lit(width))
    )
    w = Window.partitionBy(KEY).orderBy("_idx")
    islands = flagged.withColumn("_run", F.col("_idx") - F.row_number().over(w))
    runs = islands.groupBy(KEY, "_run").agg(
        F.min("period_start").alias("run_start"),
        F.max("period_end").alias("run_end"),
        F.count(F.lit(1)).alias("periods"),
        F.avg("z_score").alias("mean_z"),
    )
    return runs.select(KEY, "run_start", "run_end", "periods", "mean_z")


def anomaly_days(scored: DataFrame) -> DataFrame:
    """Per turbine flagged at least once: counts and first/last flagged period."""
    flag = F.col("is_anomaly")
    agg = scored.groupBy(KEY).agg(
        F.count_if(flag).alias("flagged_periods"),
        F.count(F.lit(1)).alias("scored_periods"),
        F.min(F.when(flag, F.col("period_start"))).alias("first_flagged"),
        F.max(F.when(flag, F.col("period_start"))).alias("last_flagged"),
        F.count_if(flag & (F.col("z_score") < 0)).alias("low_flags"),
    )
    return agg.where(F.col("flagged_periods") > 0)


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """For each candidate threshold, flagged turbine-periods and turbines.

    Each scored row is paired with the short literal list of thresholds
    (an ``explode``, not a join), then one grouped pass counts them.
    """
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    pairs = scored.select(KEY, "z_score", F.explode(arr).alias("threshold"))
    hit = F.abs(F.col("z_score")) > F.col("threshold")
    return pairs.groupBy("threshold").agg(
        F.count_if(hit).alias("flagged"),
        F.count_distinct(F.when(hit, F.col(KEY))).alias("turbines"),
    )


def weakest(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` turbines with the lowest mean z-score (NaN last, ties by id)."""
    per = scored.groupBy(KEY).agg(
        F.avg("z_score").alias("mean_z"), F.count(F.lit(1)).alias("periods")
    )
    order = [F.col("mean_z").asc(), F.col(KEY).asc()]
    top = per.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", KEY, "mean_z", "periods")


def fleet_period_stats(scored: DataFrame) -> DataFrame:
    """Per period: turbines, readings, fleet mean and spread, flagged turbines."""
    return scored.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum("reading_count").cast("long").alias("readings"),
        F.first("fleet_avg_power_mw").alias("fleet_avg_power_mw"),
        F.first("fleet_stddev_mw").alias("fleet_stddev_mw"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
    )


def iterative_trim(
    spark: SparkSession,
    summary: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_baseline: int = 3,
) -> DataFrame:
    """Robust baseline: drop flagged turbines from each period's baseline and
    rescore until no new turbine is flagged or fewer than ``min_baseline``
    remain.

    A turbine is in a baseline as long as none of the period's baselines so far
    flagged it. So only these are stored, one mean and stddev per round and
    period, and every round is one grouped aggregate over the summary.
    """
    check_threshold(threshold)
    folder = run_folder(spark, "trim")
    values = summary.select(KEY, "period_start", "avg_power_mw")

    def zscore(baseline: Column) -> Column:
        return guarded_zscore("avg_power_mw", baseline["mean"], baseline["stddev"])

    def flagged(baseline: Column) -> Column:
        return F.abs(zscore(baseline)) > F.lit(threshold)

    def with_periods(periods: DataFrame) -> DataFrame:
        return values.join(broadcast_if_bounded(periods, MAX_BROADCAST_GROUPS), "period_start")

    baseline = F.struct(
        F.avg("avg_power_mw").alias("mean"), F.stddev_samp("avg_power_mw").alias("stddev")
    )
    last = F.element_at("baselines", -1)
    earlier = F.slice("baselines", F.lit(1), F.size("baselines") - 1)
    periods = values.groupBy("period_start").agg(F.array(baseline).alias("baselines"))
    periods = stage(periods.withColumn("active", F.lit(True)), folder, "periods")
    while True:  # every round but the last drops a turbine from each active period
        active = periods.where("active").drop("active")
        if active.isEmpty():
            break
        based = with_periods(active).where(F.forall(earlier, lambda b: ~flagged(b)))
        rest = based.select("period_start", "avg_power_mw", flagged(last).alias("drop")).withColumn(
            "avg_power_mw", F.when(~F.col("drop"), F.col("avg_power_mw"))
        )
        trimmed = rest.groupBy("period_start").agg(
            baseline.alias("next"), F.count_if("drop").alias("dropped"), F.count_if(~F.col("drop")).alias("left")
        )
        trimmed = trimmed.where((F.col("dropped") > 0) & (F.col("left") >= min_baseline))
        more = F.when(F.col("next").isNotNull(), F.concat("baselines", F.array("next")))
        periods = stage(
            periods.join(trimmed, "period_start", "left").select(
                "period_start",
                F.coalesce(more, "baselines").alias("baselines"),
                F.col("next").isNotNull().alias("active"),
            ),
            folder,
            "periods",
        )
    return with_periods(periods).select(
        KEY,
        "period_start",
        zscore(last).alias("z_score"),
        flagged(last).alias("is_anomaly"),
        F.size("baselines").cast("long").alias("rounds"),
    )
