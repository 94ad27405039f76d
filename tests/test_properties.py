import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import raw
from windward.operators import peers, quality, rollup

TIMES = [
    "2026-01-01T00:00:00Z",
    "2026-01-01T02:00:00+02:00",
    "2026-01-01T05:30:00Z",
    "2026-01-02 07:00:00",
    "2026-01-02T23:59:59.5Z",
    "2026-01-03",
    "not-a-time",
    None,
]
IDS = ["T01", " T01 ", "T02", "t02", "T03", "T04", "   ", None, "T05", "T06"]
VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-5, max_value=400, allow_nan=False, allow_infinity=False),
)
ROWS = st.lists(
    st.tuples(st.sampled_from(TIMES), st.sampled_from(IDS), VALUES, VALUES, VALUES),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _clean(df):
    return sorted(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
        for r in quality.clean_readings(df)
        .select("turbine_id", "event_ts", "wind_speed", "wind_direction", "power_output_mw")
        .collect()
    )


@SETTINGS
@given(ROWS)
def test_cleaning_ignores_partitioning_and_repeats(spark, rows):
    df = raw(spark, rows)
    base = _clean(df)
    assert _clean(df.repartition(5)) == base
    assert _clean(df.unionByName(df)) == base


@SETTINGS
@given(ROWS)
def test_reading_counts_add_up_and_scores_balance(spark, rows):
    cleaned = quality.clean_readings(raw(spark, rows))
    summary = rollup.summarise(cleaned, 24)
    total = summary.agg(F.sum("reading_count")).first()[0] or 0
    assert total == cleaned.count()
    scored = peers.identify_anomalies(summary).collect()
    by_period = {}
    for r in scored:
        by_period.setdefault(r.period_start, []).append(r)
    for members in by_period.values():
        sd = members[0].fleet_stddev_mw
        if sd is not None and math.isfinite(sd) and sd > 0:
            n = len(members)
            assert abs(sum(r.z_score for r in members)) < 1e-6 * n
            assert all(abs(r.z_score) <= (n - 1) / math.sqrt(n) + 1e-9 for r in members)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark):
    rows = [("2026-01-01T00:00:00Z", f"T0{i}", 10.0, 100.0, 1.0 + i) for i in range(6)]
    df = raw(spark, rows)
    scored = peers.identify_anomalies(rollup.summarise(quality.clean_readings(df), 24))
    plan = _plan(scored)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "HashAggregate" in plan
