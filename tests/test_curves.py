import datetime as dt
import os
from windward.plans import fleet


def test_learned_curve_beats_the_mean_on_held_out_readings(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = fleet.learned_power_curve(spark, data).collect()
    assert rows
    for r in rows:
        if r.test_rows >= 1000:
            assert r.rmse_mw <= 0.5 * r.baseline_rmse_mw, r


def test_degradation_and_residuals_point_at_the_same_turbines(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    degraded = {r.turbine_id for r in fleet.degradation_detection(spark, data).collect()}
    residual = fleet.power_residual_anomalies(spark, data).where("is_anomaly")
    worst = {r.turbine_id for r in residual.groupBy("turbine_id").count().where("count >= 10").collect()}
    # turbines short of their curve on ten or more days are the degraded ones
    assert degraded
    assert worst and worst <= degraded
