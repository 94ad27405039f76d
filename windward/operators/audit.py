"""Line-level audit of the cleaning rules: why each raw line was rejected.

One pass assigns every raw line the first rule that rejects it, in the
order the job applies them: ``bad_time``, ``bad_id``, ``duplicate``,
``bad_power`` and, at turbine level, ``no_wind``. Kept lines get no
reason. The duplicate test ranks copies within ``(turbine_id, event_ts)``;
lines without a valid key are each put in a window partition of their own
(by file and line), so NULL keys never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.time import parse_event_time
from windward.functions.values import non_negative, null_outside, trim_spaces
from windward.operators import quality

REASONS = ("bad_time", "bad_id", "duplicate", "bad_power", "no_wind")


def annotate_rejections(raw: DataFrame, turbine_level: bool = True) -> DataFrame:
    """Raw lines (``power_output_mw`` named) with ``event_ts``, ``clean_id`` and
    ``reason``; also ``speed_nulled`` and ``direction_nulled`` for lines that
    pass the line-level rules."""
    df = raw.withColumn("event_ts", parse_event_time("timestamp")).withColumn(
        "clean_id", trim_spaces("turbine_id")
    )
    has_time = F.col("event_ts").isNotNull()
    has_id = F.coalesce(F.length("clean_id") > 0, F.lit(False))
    keyed = has_time & has_id
    order = [
        F.when(non_negative(quality.POWER), F.lit(0)).otherwise(F.lit(1)),
        F.col(quality.POWER).asc_nulls_last(),
        F.col(quality.SPEED).asc_nulls_last(),
        F.col(quality.DIRECTION).asc_nulls_last(),
        F.col(quality.SOURCE).asc_nulls_last(),
        F.col("line_number").asc_nulls_last(),
        # exact repeats of a line can differ only in how the time was written
        F.col("timestamp").asc_nulls_last(),
        F.col("turbine_id").asc_nulls_last(),
    ]
    w = Window.partitionBy(
        F.when(keyed, F.col("clean_id")),
        F.when(keyed, F.col("event_ts")),
        F.when(~keyed, F.col("source_file")),
        F.when(~keyed, F.col("line_number")),
    ).orderBy(*order)
    ranked = df.withColumn("_copy", F.row_number().over(w))
    reason = (
        F.when(~has_time, F.lit("bad_time"))
        .when(~has_id, F.lit("bad_id"))
        .when(F.col("_copy") > 1, F.lit("duplicate"))
        .when(~F.coalesce(non_negative(quality.POWER), F.lit(False)), F.lit("bad_power"))
    )
    out = ranked.withColumn("reason", reason).drop("_copy")
    speed = null_outside(quality.SPEED, *quality.SPEED_RANGE)
    direction = null_outside(quality.DIRECTION, *quality.DIRECTION_RANGE, high_inclusive=False)
    out = out.withColumn("speed_nulled", F.col("reason").isNull() & speed.isNull()).withColumn(
        "direction_nulled", F.col("reason").isNull() & direction.isNull()
    )
    if not turbine_level:
        return out
    kept = F.col("reason").isNull()
    wind = (
        out.where(kept)
        .groupBy("clean_id")
        .agg(
            F.count_if(~F.col("speed_nulled")).alias("_speeds"),
            F.count_if(~F.col("direction_nulled")).alias("_dirs"),
        )
        .where((F.col("_speeds") == 0) | (F.col("_dirs") == 0))
        .select("clean_id", F.lit(True).alias("_no_wind"))
    )
    # One row per turbine without valid wind; broadcast, the lines are shuffled only once.
    joined = out.join(F.broadcast(wind), "clean_id", "left")
    return joined.withColumn(
        "reason",
        F.when(kept & F.coalesce(F.col("_no_wind"), F.lit(False)), F.lit("no_wind")).otherwise(
            F.col("reason")
        ),
    ).drop("_no_wind")


def quality_report(annotated: DataFrame) -> DataFrame:
    """Per source file: lines and how many each rule rejected or altered."""
    r = F.col("reason")
    return annotated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r == "bad_time").alias("bad_time"),
        F.count_if(r == "bad_id").alias("bad_id"),
        F.count_if(r == "duplicate").alias("duplicate"),
        F.count_if(r == "bad_power").alias("bad_power"),
        F.count_if(F.col("speed_nulled")).alias("speed_nulled"),
        F.count_if(F.col("direction_nulled")).alias("direction_nulled"),
        F.count_if(r.isNull()).alias("kept"),
    )
