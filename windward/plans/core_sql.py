"""Reference SQL (DuckDB dialect) stating what the core queries return.

Tests register the landing tables as DuckDB views under their own names and
compare each query's result with the statement here. The statements are
written from the rules, independently of the Spark plans: timestamps are
parsed from regular-expression parts rather than by a cast, and medians
use ``quantile_disc``, the lower median.
"""

# ISO-8601 grammar accepted for event times, with capture groups for year,
# month, day, hour, minute, second, fraction and offset.
_ISO_PARTS = (
    r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ](\d{1,2})(?::(\d{1,2})"
    r"(?::(\d{1,2})(?:\.(\d*))?)?)?(Z|[+-]\d{2}:\d{2})?)?)?)?\s*$"
)

_PARSE = f"""
parts AS (
    SELECT *,
        regexp_full_match(coalesce("timestamp", ''), '{_ISO_PARTS}') AS iso_ok,
        regexp_extract("timestamp", '{_ISO_PARTS}',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS p
    FROM turbine_readings
),
parsed AS (
    SELECT * EXCLUDE (iso_ok, p),
        CASE WHEN iso_ok
              AND coalesce(nullif(p.h, ''), '0')::INT < 24
              AND coalesce(nullif(p.mi, ''), '0')::INT < 60
              AND coalesce(nullif(p.s, ''), '0')::INT < 60
        THEN TRY_CAST(
            p.y || '-' || lpad(coalesce(nullif(p.mo, ''), '1'), 2, '0')
                || '-' || lpad(coalesce(nullif(p.d, ''), '1'), 2, '0')
                || ' ' || lpad(coalesce(nullif(p.h, ''), '0'), 2, '0')
                || ':' || lpad(coalesce(nullif(p.mi, ''), '0'), 2, '0')
                || ':' || lpad(coalesce(nullif(p.s, ''), '0'), 2, '0')
                || '.' || rpad(left(p.f, 6), 6, '0')
                || CASE WHEN p.z IN ('', 'Z') THEN '+00:00' ELSE p.z END
            AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS event_ts
    FROM parts
)"""

_CLEAN_TEMPLATE = f"""
WITH {_PARSE.strip()},
keyed AS (
    SELECT trim(turbine_id, ' ') AS turbine_id, event_ts, wind_speed, wind_direction,
           power_output AS power_output_mw, source_file, line_number
    FROM parsed
    WHERE event_ts IS NOT NULL AND length(trim(turbine_id, ' ')) > 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY turbine_id, event_ts
        ORDER BY CASE WHEN power_output_mw >= 0 THEN 0 ELSE 1 END,
                 power_output_mw ASC NULLS LAST, wind_speed ASC NULLS LAST,
                 wind_direction ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM keyed
),
dedup AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
valued AS (
    SELECT turbine_id, event_ts,
        CASE WHEN wind_speed >= 0 AND wind_speed <= 75 THEN wind_speed END AS wind_speed,
        CASE WHEN wind_direction >= 0 AND wind_direction < 360 THEN wind_direction END
            AS wind_direction,
        power_output_mw, source_file
    FROM dedup
    WHERE power_output_mw >= 0
),
medians AS (
    SELECT turbine_id,
        quantile_disc(wind_speed, 0.5) AS med_speed,
        quantile_disc(wind_direction, 0.5) AS med_direction
    FROM valued GROUP BY turbine_id
),
cleaned AS (
    SELECT v.turbine_id,
        coalesce(v.wind_speed, m.med_speed) AS wind_speed,
        coalesce(v.wind_direction, m.med_direction) AS wind_direction,
        v.power_output_mw, v.source_file, v.event_ts,
        CAST(v.event_ts AS DATE) AS event_date
    FROM valued v JOIN medians m USING (turbine_id)
    WHERE m.med_speed IS NOT NULL AND m.med_direction IS NOT NULL
),
summary AS (
    SELECT turbine_id,
        time_bucket(INTERVAL {{hours}} HOUR, event_ts, TIMESTAMP '1970-01-01') AS period_start,
        min(power_output_mw) AS min_power_mw, max(power_output_mw) AS max_power_mw,
        avg(power_output_mw) AS avg_power_mw,
        CASE WHEN count(*) > 1 THEN
            sqrt(greatest(sum(power_output_mw * power_output_mw)
                 - sum(power_output_mw) * sum(power_output_mw) / count(*), 0) / (count(*) - 1))
        END AS power_stddev_mw,
        count(*) AS reading_count
    FROM cleaned GROUP BY ALL
),
fleet AS (
    SELECT period_start, avg(avg_power_mw) AS fleet_avg_power_mw,
        stddev_samp(avg_power_mw) AS fleet_stddev_mw
    FROM summary GROUP BY period_start
),
scored AS (
    SELECT s.*, s.period_start + INTERVAL {{hours}} HOUR AS period_end,
        CAST(s.period_start AS DATE) AS period_date,
        f.fleet_avg_power_mw, f.fleet_stddev_mw,
        CASE WHEN f.fleet_stddev_mw > 0
             THEN (s.avg_power_mw - f.fleet_avg_power_mw) / f.fleet_stddev_mw
             ELSE 0.0 END AS z_score
    FROM summary s JOIN fleet f USING (period_start)
)"""


def _clean(hours: int = 24) -> str:
    return _CLEAN_TEMPLATE.replace("{hours}", str(hours))


_CLEAN = _clean(24)

CLEANED_READINGS_SQL = (
    _CLEAN
    + """
SELECT turbine_id, wind_speed, wind_direction, power_output_mw, source_file, event_ts, event_date
FROM cleaned"""
)

DEDUPLICATED_READINGS_SQL = (
    _CLEAN
    + """
SELECT turbine_id, event_ts, wind_speed, wind_direction, power_output_mw, source_file
FROM dedup"""
)

SCORED_TURBINE_PERIODS_SQL = (
    _CLEAN
    + """
SELECT turbine_id, period_start, period_end, min_power_mw, max_power_mw, avg_power_mw,
    power_stddev_mw, reading_count, period_date, fleet_avg_power_mw, fleet_stddev_mw,
    z_score, abs(z_score) > 2.0 AS is_anomaly
FROM scored"""
)

FLAGGED_TURBINE_PERIODS_SQL = (
    _CLEAN
    + """
SELECT turbine_id, period_start, period_date, avg_power_mw, z_score
FROM scored WHERE abs(z_score) > 2.0"""
)

PARSED_EVENT_TIMES_CTE = _PARSE.strip()

PARSED_EVENT_TIMES_SQL = f"""
WITH {PARSED_EVENT_TIMES_CTE}
SELECT "timestamp", event_ts, source_file, line_number FROM parsed"""


def _summary_sql(hours: int) -> str:
    return (
        _clean(hours)
        + f"""
SELECT turbine_id, period_start, period_start + INTERVAL {hours} HOUR AS period_end,
    min_power_mw, max_power_mw, avg_power_mw, power_stddev_mw, reading_count,
    CAST(period_start AS DATE) AS period_date
FROM summary"""
    )


TURBINE_SUMMARY_SQL = _summary_sql(24)
TURBINE_SUMMARY_5H_SQL = _summary_sql(5)
TURBINE_SUMMARY_WEEKLY_SQL = _summary_sql(168)

PERIOD_ASSIGNMENT_SQL = (
    _CLEAN
    + """
SELECT turbine_id, event_ts,
    time_bucket(INTERVAL 24 HOUR, event_ts, TIMESTAMP '1970-01-01') AS period_start,
    time_bucket(INTERVAL 24 HOUR, event_ts, TIMESTAMP '1970-01-01') + INTERVAL 24 HOUR AS period_end
FROM cleaned"""
)

EVENT_DATE_SIZES_SQL = (
    _CLEAN
    + """
SELECT event_date, count(*) AS readings, count(DISTINCT turbine_id) AS turbines,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM cleaned GROUP BY event_date"""
)

FLEET_BASELINE_SQL = (
    _CLEAN
    + """
SELECT turbine_id, period_start, avg_power_mw, fleet_avg_power_mw, fleet_stddev_mw FROM scored"""
)

FLEET_ZSCORES_SQL = _CLEAN + "\nSELECT turbine_id, period_start, z_score FROM scored"

ANOMALY_REPORT_SQL = (
    _CLEAN
    + """
SELECT turbine_id, period_start, period_end, avg_power_mw, fleet_avg_power_mw,
    fleet_stddev_mw, z_score
FROM scored WHERE abs(z_score) > 2.0
ORDER BY period_start, turbine_id LIMIT 20"""
)

TURBINE_ANOMALY_DAYS_SQL = (
    _CLEAN
    + """
SELECT turbine_id,
    count(*) FILTER (WHERE abs(z_score) > 2.0) AS flagged_periods,
    count(*) AS scored_periods,
    min(period_start) FILTER (WHERE abs(z_score) > 2.0) AS first_flagged,
    max(period_start) FILTER (WHERE abs(z_score) > 2.0) AS last_flagged,
    count(*) FILTER (WHERE abs(z_score) > 2.0 AND z_score < 0) AS low_flags
FROM scored GROUP BY turbine_id
HAVING count(*) FILTER (WHERE abs(z_score) > 2.0) > 0"""
)

THRESHOLD_SWEEP_SQL = (
    _CLEAN
    + """
SELECT t.threshold,
    count(s.turbine_id) AS flagged,
    count(DISTINCT s.turbine_id) AS turbines
FROM (VALUES (1.0), (1.5), (2.0), (2.5), (3.0)) AS t(threshold)
LEFT JOIN scored s ON abs(s.z_score) > t.threshold
GROUP BY t.threshold"""
)

FLEET_PERIOD_STATS_SQL = (
    _CLEAN
    + """
SELECT period_start, count(*) AS turbines, sum(reading_count) AS readings,
    any_value(fleet_avg_power_mw) AS fleet_avg_power_mw,
    any_value(fleet_stddev_mw) AS fleet_stddev_mw,
    count(*) FILTER (WHERE abs(z_score) > 2.0) AS flagged
FROM scored GROUP BY period_start"""
)

WEAKEST_TURBINES_SQL = (
    _CLEAN
    + """
SELECT CAST(row_number() OVER (ORDER BY mean_z, turbine_id) AS INTEGER) AS rank,
    turbine_id, mean_z, periods
FROM (SELECT turbine_id, avg(z_score) AS mean_z, count(*) AS periods
      FROM scored GROUP BY turbine_id)
ORDER BY mean_z, turbine_id LIMIT 10"""
)

TURBINE_MEDIAN_WIND_SQL = (
    _CLEAN
    + """
SELECT turbine_id,
    quantile_disc(wind_speed, 0.5) AS median_wind_speed,
    quantile_disc(wind_direction, 0.5) AS median_wind_direction,
    count(wind_speed) AS valid_speeds, count(wind_direction) AS valid_directions
FROM valued GROUP BY turbine_id"""
)

UNFILLABLE_TURBINES_SQL = (
    _CLEAN
    + """
SELECT turbine_id, count(*) AS dropped_rows,
    CASE WHEN count(wind_speed) = 0 AND count(wind_direction) = 0 THEN 'both'
         WHEN count(wind_speed) = 0 THEN 'speed' ELSE 'direction' END AS reason
FROM valued GROUP BY turbine_id
HAVING count(wind_speed) = 0 OR count(wind_direction) = 0"""
)

VALID_KEYS_SQL = (
    f"WITH {_PARSE.strip()}"
    + """
SELECT trim(turbine_id, ' ') AS turbine_id, event_ts, wind_speed, wind_direction,
    power_output AS power_output_mw, source_file, line_number
FROM parsed WHERE event_ts IS NOT NULL AND length(trim(turbine_id, ' ')) > 0"""
)

BOUNDED_WIND_SPEED_SQL = """
SELECT source_file, line_number, wind_speed AS raw_wind_speed,
    CASE WHEN wind_speed >= 0 AND wind_speed <= 75 THEN wind_speed END AS wind_speed
FROM turbine_readings"""

BOUNDED_WIND_DIRECTION_SQL = """
SELECT source_file, line_number, wind_direction AS raw_wind_direction,
    CASE WHEN wind_direction >= 0 AND wind_direction < 360 THEN wind_direction END
        AS wind_direction
FROM turbine_readings"""

VALID_POWER_SQL = """
SELECT source_file, line_number, power_output AS power_output_mw
FROM turbine_readings WHERE power_output >= 0"""

FINITE_POWER_SQL = """
SELECT source_file, line_number, power_output AS power_output_mw
FROM turbine_readings WHERE power_output >= 0 AND isfinite(power_output)"""

CURRENT_REGISTRY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM turbine_registry),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY turbine_id) AS versions,
        row_number() OVER (PARTITION BY turbine_id ORDER BY valid_from DESC NULLS LAST,
            CASE status WHEN 'decommissioned' THEN 0 WHEN 'curtailed' THEN 1
                        WHEN 'active' THEN 2 ELSE 3 END,
            site_code ASC NULLS LAST) AS rn
    FROM rows
)
SELECT turbine_id, site_code, model_code, rated_power_mw, commissioned_on, valid_from,
    status, versions
FROM ranked WHERE rn = 1"""

FILE_MANIFEST_SQL = """
WITH per_file AS (
    SELECT source_file, count(*) AS deliveries, arg_max(line_count, landed_at) AS claimed_lines
    FROM file_deliveries GROUP BY source_file
),
received AS (
    SELECT source_file, count(DISTINCT line_number) AS received_lines
    FROM turbine_readings GROUP BY source_file
)
SELECT p.source_file, p.deliveries, p.claimed_lines,
    coalesce(r.received_lines, 0) AS received_lines,
    CASE WHEN coalesce(r.received_lines, 0) = 0 THEN 'missing'
         WHEN p.claimed_lines IS NULL THEN 'unknown'
         WHEN p.claimed_lines = r.received_lines THEN 'ok' ELSE 'mismatch' END AS status
FROM per_file p LEFT JOIN received r USING (source_file)"""

REDELIVERED_FILES_SQL = """
WITH d AS (
    SELECT source_file, count(*) AS deliveries, min(landed_at) AS first_landed_at,
        max(landed_at) AS last_landed_at
    FROM file_deliveries GROUP BY source_file HAVING count(*) > 1
),
r AS (
    SELECT source_file, count(*) - count(DISTINCT line_number) AS repeated_lines
    FROM turbine_readings GROUP BY source_file
)
SELECT d.*, coalesce(r.repeated_lines, 0) AS repeated_lines
FROM d LEFT JOIN r USING (source_file)"""

# --------------------------------------------------- quality and master data

_REASONS = f"""
WITH {_PARSE.strip()},
keyed AS (
    SELECT *, trim(turbine_id, ' ') AS clean_id,
        event_ts IS NOT NULL AS has_time,
        coalesce(length(trim(turbine_id, ' ')) > 0, false) AS has_id
    FROM parsed
),
ranked AS (
    SELECT *, CASE WHEN has_time AND has_id THEN row_number() OVER (
        PARTITION BY has_time AND has_id, clean_id, event_ts
        ORDER BY CASE WHEN power_output >= 0 THEN 0 ELSE 1 END,
                 power_output ASC NULLS LAST, wind_speed ASC NULLS LAST,
                 wind_direction ASC NULLS LAST, source_file ASC NULLS LAST,
                 line_number ASC NULLS LAST, "timestamp" ASC NULLS LAST,
                 turbine_id ASC NULLS LAST) END AS copy
    FROM keyed
),
reasons AS (
    SELECT *,
        CASE WHEN NOT has_time THEN 'bad_time'
             WHEN NOT has_id THEN 'bad_id'
             WHEN copy > 1 THEN 'duplicate'
             WHEN NOT coalesce(power_output >= 0, false) THEN 'bad_power' END AS reason
    FROM ranked
),
flagged AS (
    SELECT *,
        reason IS NULL AND NOT coalesce(wind_speed >= 0 AND wind_speed <= 75, false)
            AS speed_nulled,
        reason IS NULL AND NOT coalesce(wind_direction >= 0 AND wind_direction < 360, false)
            AS direction_nulled
    FROM reasons
)"""

DATA_QUALITY_REPORT_SQL = (
    _REASONS
    + """
SELECT source_file, count(*) AS lines,
    count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
    count(*) FILTER (WHERE reason = 'bad_id') AS bad_id,
    count(*) FILTER (WHERE reason = 'duplicate') AS duplicate,
    count(*) FILTER (WHERE reason = 'bad_power') AS bad_power,
    count(*) FILTER (WHERE speed_nulled) AS speed_nulled,
    count(*) FILTER (WHERE direction_nulled) AS direction_nulled,
    count(*) FILTER (WHERE reason IS NULL) AS kept
FROM flagged GROUP BY source_file"""
)

QUARANTINED_LINES_SQL = (
    _REASONS
    + """,
no_wind AS (
    SELECT clean_id FROM flagged WHERE reason IS NULL GROUP BY clean_id
    HAVING count(*) FILTER (WHERE NOT speed_nulled) = 0
        OR count(*) FILTER (WHERE NOT direction_nulled) = 0
)
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output, source_file,
    line_number,
    coalesce(reason, CASE WHEN clean_id IN (SELECT clean_id FROM no_wind) THEN 'no_wind' END)
        AS reason
FROM flagged
WHERE reason IS NOT NULL OR clean_id IN (SELECT clean_id FROM no_wind)"""
)

_VALUE_TEXT = (
    "coalesce(CAST(wind_speed AS VARCHAR), '-') || '|' || "
    "coalesce(CAST(wind_direction AS VARCHAR), '-') || '|' || "
    "coalesce(CAST(power_output AS VARCHAR), '-')"
)

DUPLICATE_KEYS_SQL = f"""
WITH {_PARSE.strip()}
SELECT trim(turbine_id, ' ') AS turbine_id, event_ts, count(*) AS copies,
    count(DISTINCT source_file) AS files,
    count(DISTINCT {_VALUE_TEXT}) > 1 AS conflicting
FROM parsed
WHERE event_ts IS NOT NULL AND length(trim(turbine_id, ' ')) > 0
GROUP BY ALL HAVING count(*) > 1"""

LATE_READINGS_SQL = f"""
WITH {_PARSE.strip()},
late AS (
    SELECT source_file, CAST(event_ts AS DATE) AS event_date,
        TRY_CAST(regexp_extract(source_file, '/(\\d{{4}}-\\d{{2}}-\\d{{2}})/[^/]*$', 1) AS DATE)
            AS file_date,
        trim(turbine_id, ' ') AS tid
    FROM parsed WHERE event_ts IS NOT NULL
),
landed AS (SELECT source_file, max(landed_at) AS landed FROM file_deliveries GROUP BY ALL)
SELECT event_date, CAST(file_date - event_date AS INTEGER) AS days_late, count(*) AS readings,
    count(DISTINCT CASE WHEN length(tid) > 0 THEN tid END) AS turbines,
    max(landed) AS max_landed_at
FROM late LEFT JOIN landed USING (source_file)
WHERE file_date > event_date
GROUP BY ALL"""

UNREGISTERED_IDS_SQL = f"""
WITH {_PARSE.strip()},
ids AS (
    SELECT trim(turbine_id, ' ') AS turbine_id, count(*) AS readings FROM parsed
    WHERE event_ts IS NOT NULL AND length(trim(turbine_id, ' ')) > 0 GROUP BY ALL
),
reg AS (SELECT DISTINCT turbine_id FROM turbine_registry),
near AS (
    SELECT upper(regexp_replace(turbine_id, '[\\t \\x{{00A0}}]', '', 'g')) AS norm,
        min(turbine_id) AS near_match
    FROM reg GROUP BY ALL
)
SELECT i.turbine_id, i.readings, n.near_match
FROM ids i LEFT JOIN near n
  ON upper(regexp_replace(i.turbine_id, '[\\t \\x{{00A0}}]', '', 'g')) = n.norm
WHERE i.turbine_id NOT IN (SELECT turbine_id FROM reg)"""

_LATEST_REGISTRY = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY valid_from DESC,
            CASE status WHEN 'decommissioned' THEN 0 WHEN 'curtailed' THEN 1
                        WHEN 'active' THEN 2 ELSE 3 END, site_code) AS rn
        FROM (SELECT DISTINCT * FROM turbine_registry))
    WHERE rn = 1
)"""

SITE_BASELINE_SQL = (
    _CLEAN
    + f""",
{_LATEST_REGISTRY.strip()},
tagged AS (
    SELECT s.turbine_id, s.period_start, s.avg_power_mw,
        coalesce(l.site_code, 'unknown') AS site_code
    FROM summary s LEFT JOIN latest l USING (turbine_id)
),
scored_site AS (
    SELECT *,
        avg(avg_power_mw) OVER (PARTITION BY period_start, site_code) AS m,
        stddev_samp(avg_power_mw) OVER (PARTITION BY period_start, site_code) AS sd
    FROM tagged
)
SELECT turbine_id, period_start, site_code,
    CASE WHEN sd > 0 THEN (avg_power_mw - m) / sd ELSE 0.0 END AS z_score,
    abs(CASE WHEN sd > 0 THEN (avg_power_mw - m) / sd ELSE 0.0 END) > 2.0 AS is_anomaly
FROM scored_site"""
)

MODEL_BASELINE_SQL = (
    _CLEAN
    + """,
versions AS (SELECT DISTINCT * FROM turbine_registry),
version_at AS (
    SELECT s.turbine_id, s.period_start, s.avg_power_mw, v.model_code,
        row_number() OVER (PARTITION BY s.turbine_id, s.period_start
                           ORDER BY v.valid_from DESC NULLS LAST) AS rn
    FROM summary s LEFT JOIN versions v
      ON v.turbine_id = s.turbine_id AND v.valid_from <= s.period_start
),
tagged AS (
    SELECT turbine_id, period_start, avg_power_mw, coalesce(model_code, 'unknown') AS model_code
    FROM version_at WHERE rn = 1
),
scored_model AS (
    SELECT *,
        avg(avg_power_mw) OVER (PARTITION BY period_start, model_code) AS m,
        stddev_samp(avg_power_mw) OVER (PARTITION BY period_start, model_code) AS sd
    FROM tagged
)
SELECT turbine_id, period_start, model_code,
    CASE WHEN sd > 0 THEN (avg_power_mw - m) / sd ELSE 0.0 END AS z_score,
    abs(CASE WHEN sd > 0 THEN (avg_power_mw - m) / sd ELSE 0.0 END) > 2.0 AS is_anomaly
FROM scored_model"""
)

CAPACITY_FACTORS_SQL = (
    _CLEAN
    + """,
daily AS (
    SELECT turbine_id, CAST(event_ts AS DATE) AS day, avg(power_output_mw) AS avg_power_mw
    FROM cleaned GROUP BY ALL
),
versions AS (SELECT DISTINCT * FROM turbine_registry),
version_at AS (
    SELECT d.*, v.rated_power_mw AS reg_rated, v.model_code,
        row_number() OVER (PARTITION BY d.turbine_id, d.day
                           ORDER BY v.valid_from DESC NULLS LAST) AS rn
    FROM daily d LEFT JOIN versions v
      ON v.turbine_id = d.turbine_id AND v.valid_from <= CAST(d.day AS TIMESTAMP)
),
rated AS (
    SELECT a.turbine_id, a.day, a.avg_power_mw,
        coalesce(a.reg_rated, m.rated_power_mw) AS rated_power_mw
    FROM version_at a LEFT JOIN turbine_models m USING (model_code)
    WHERE a.rn = 1
)
SELECT turbine_id, day, avg_power_mw, rated_power_mw, avg_power_mw / rated_power_mw AS capacity_factor
FROM rated WHERE rated_power_mw > 0"""
)

MONTHLY_SITE_PRODUCTION_SQL = f"""
WITH {_PARSE.strip()},
{_LATEST_REGISTRY.strip()},
rated AS (
    SELECT l.turbine_id, l.site_code, coalesce(l.rated_power_mw, m.rated_power_mw) AS rated
    FROM latest l LEFT JOIN turbine_models m USING (model_code)
),
instants AS (
    SELECT t.turbine_id, t.site_code, t.rated, p.event_ts, min(p.power_output) AS power
    FROM parsed p JOIN rated t ON trim(p.turbine_id, ' ') = t.turbine_id
    WHERE t.rated > 0 AND p.event_ts IS NOT NULL AND p.power_output BETWEEN 0 AND 2 * t.rated
    GROUP BY ALL
),
hourly AS (
    SELECT turbine_id, site_code, rated, date_trunc('hour', event_ts) AS hour, avg(power) AS mwh
    FROM instants GROUP BY ALL
),
loads AS (SELECT site_code, hour, avg(mwh / rated) AS load FROM hourly GROUP BY ALL),
fleet AS (SELECT DISTINCT turbine_id, site_code, rated, date_trunc('month', hour) AS month FROM hourly),
slots AS (
    SELECT *, unnest(generate_series(month::TIMESTAMP, month::TIMESTAMP + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
                                     INTERVAL 1 HOUR)) AS hour
    FROM fleet
)
SELECT s.site_code, CAST(s.month AS DATE) AS month, count(DISTINCT s.turbine_id) AS turbines,
    sum(h.mwh) AS measured_mwh,
    count(*) FILTER (WHERE h.mwh IS NULL) AS missing_hours,
    coalesce(sum(s.rated * coalesce(l.load, 0)) FILTER (WHERE h.mwh IS NULL), 0) AS estimated_mwh
FROM slots s
LEFT JOIN hourly h ON h.turbine_id = s.turbine_id AND h.hour = s.hour
LEFT JOIN loads l ON l.site_code IS NOT DISTINCT FROM s.site_code AND l.hour = s.hour
GROUP BY s.site_code, s.month"""

SILENT_TURBINES_SQL = (
    _CLEAN
    + f""",
{_LATEST_REGISTRY.strip()},
periods AS (SELECT DISTINCT period_start FROM summary)
SELECT l.turbine_id, p.period_start
FROM latest l, periods p
WHERE l.status = 'active'
  AND NOT EXISTS (SELECT 1 FROM summary s
                  WHERE s.turbine_id = l.turbine_id AND s.period_start = p.period_start)"""
)

MISSING_HOURS_SQL = (
    _CLEAN
    + """,
daily AS (
    SELECT turbine_id, CAST(event_ts AS DATE) AS day, count(*) AS readings,
        count(DISTINCT date_trunc('hour', event_ts)) AS hours_present
    FROM cleaned GROUP BY ALL
),
span AS (SELECT turbine_id, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY ALL),
calendar AS (
    SELECT turbine_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
)
SELECT c.turbine_id, c.day, coalesce(d.readings, 0) AS readings,
    coalesce(d.hours_present, 0) AS hours_present, 24 - coalesce(d.hours_present, 0) AS hours_missing
FROM calendar c LEFT JOIN daily d USING (turbine_id, day)"""
)

ANOMALY_RUNS_SQL = (
    _CLEAN
    + """,
flags AS (
    SELECT turbine_id, period_start, z_score,
        epoch(period_start) // 86400 - row_number() OVER (
            PARTITION BY turbine_id ORDER BY period_start) AS grp
    FROM scored WHERE abs(z_score) > 2.0
)
SELECT turbine_id, min(period_start) AS run_start,
    max(period_start) + INTERVAL 24 HOUR AS run_end, count(*) AS periods, avg(z_score) AS mean_z
FROM flags GROUP BY turbine_id, grp"""
)

STDDEV_FLOOR_SQL = (
    _CLEAN
    + """
SELECT turbine_id, period_start,
    CASE WHEN fleet_stddev_mw >= 0.01 THEN (avg_power_mw - fleet_avg_power_mw) / fleet_stddev_mw
         ELSE 0.0 END AS z_score,
    abs(CASE WHEN fleet_stddev_mw >= 0.01 THEN (avg_power_mw - fleet_avg_power_mw) / fleet_stddev_mw
         ELSE 0.0 END) > 2.0 AS is_anomaly
FROM scored"""
)

FINITE_POWER_ANOMALIES_SQL = (
    _CLEAN.replace(
        "WHERE power_output_mw >= 0\n", "WHERE power_output_mw >= 0 AND isfinite(power_output_mw)\n"
    )
    + """
SELECT turbine_id, period_start, avg_power_mw, fleet_avg_power_mw, fleet_stddev_mw, z_score,
    abs(z_score) > 2.0 AS is_anomaly
FROM scored"""
)

NEAREST_NEIGHBOURS_SQL = (
    _CLEAN.replace(
        "WHERE power_output_mw >= 0\n", "WHERE power_output_mw >= 0 AND isfinite(power_output_mw)\n"
    )
    + f""",
{_LATEST_REGISTRY.strip()},
points AS (
    SELECT turbine_id, 6371000 * cos(radians(latitude)) * cos(radians(longitude)) AS x,
        6371000 * cos(radians(latitude)) * sin(radians(longitude)) AS y,
        6371000 * sin(radians(latitude)) AS z
    FROM latest WHERE turbine_id IN (SELECT turbine_id FROM summary)
),
by_distance AS (
    SELECT a.turbine_id, b.turbine_id AS neighbour, row_number() OVER (PARTITION BY a.turbine_id
        ORDER BY round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2)), b.turbine_id) AS place
    FROM points a JOIN points b ON a.turbine_id <> b.turbine_id
),
around AS (
    SELECT s.turbine_id, s.period_start, any_value(s.avg_power_mw) AS avg_power_mw,
        count(n.avg_power_mw) AS neighbours, avg(n.avg_power_mw) AS m, stddev_samp(n.avg_power_mw) AS sd
    FROM summary s JOIN by_distance r ON r.turbine_id = s.turbine_id AND place <= 8
    LEFT JOIN summary n ON n.turbine_id = r.neighbour AND n.period_start = s.period_start
    GROUP BY ALL
)
SELECT turbine_id, period_start, avg_power_mw, neighbours,
    m AS neighbour_avg_power_mw, sd AS neighbour_stddev_mw,
    CASE WHEN sd > 0 THEN (avg_power_mw - m) / sd END AS z_score,
    coalesce(sd > 0 AND abs(avg_power_mw - m) / sd > 2.0, false) AS is_anomaly
FROM around"""
)

LEAVE_ONE_OUT_SQL = (
    _CLEAN
    + """,
others AS (
    SELECT turbine_id, period_start, avg_power_mw,
        avg(avg_power_mw) OVER w AS m, stddev_samp(avg_power_mw) OVER w AS sd,
        count(*) OVER w AS n
    FROM summary
    WINDOW w AS (PARTITION BY period_start ROWS BETWEEN UNBOUNDED PRECEDING
                 AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT turbine_id, period_start, avg_power_mw,
    CASE WHEN n >= 2 AND sd > 0 THEN (avg_power_mw - m) / sd END AS z_score,
    coalesce(abs(CASE WHEN n >= 2 AND sd > 0 THEN (avg_power_mw - m) / sd END) > 2.0, false)
        AS is_anomaly
FROM others"""
)

SLIDING_DAY_SQL = (
    _CLEAN
    + """,
copies AS (
    SELECT turbine_id, power_output_mw,
        date_trunc('hour', event_ts) - k * INTERVAL 1 HOUR AS window_start
    FROM cleaned, range(24) AS r(k)
)
SELECT turbine_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
    min(power_output_mw) AS min_power_mw, max(power_output_mw) AS max_power_mw,
    avg(power_output_mw) AS avg_power_mw,
    CASE WHEN count(*) > 1 THEN
        sqrt(greatest(sum(power_output_mw * power_output_mw)
             - sum(power_output_mw) * sum(power_output_mw) / count(*), 0) / (count(*) - 1))
    END AS power_stddev_mw,
    count(*) AS reading_count
FROM copies GROUP BY turbine_id, window_start"""
)

POWER_CURVE_BINS_SQL = (
    _CLEAN
    + f""",
{_LATEST_REGISTRY.strip()},
usable AS (
    SELECT d.turbine_id, d.wind_speed, d.power_output_mw, l.model_code
    FROM dedup d JOIN latest l USING (turbine_id)
    WHERE l.model_code IS NOT NULL AND d.wind_speed >= 0 AND d.wind_speed <= 75
      AND d.power_output_mw >= 0 AND isfinite(d.power_output_mw)
)
SELECT u.model_code, floor(u.wind_speed / 0.5) * 0.5 + 0.25 AS bin_center, count(*) AS readings,
    avg(u.power_output_mw) AS avg_power_mw,
    avg(u.power_output_mw) / any_value(m.rated_power_mw) AS normalised_power
FROM usable u LEFT JOIN turbine_models m USING (model_code)
GROUP BY u.model_code, floor(u.wind_speed / 0.5)"""
)

# The daily summary with zone-less text read as New York time and period
# dates taken in New York; periods stay aligned to the epoch in UTC.
NEW_YORK_SUMMARY_SQL = (
    _clean(24)
    .replace(
        "|| CASE WHEN p.z IN ('', 'Z') THEN '+00:00' ELSE p.z END\n"
        "            AS TIMESTAMPTZ) AT TIME ZONE 'UTC'",
        "|| CASE WHEN p.z = 'Z' THEN '+00:00' ELSE p.z END\n"
        "            AS TIMESTAMPTZ) AT TIME ZONE 'UTC'",
    )
    .replace(
        "        END AS event_ts\n    FROM parts",
        "        END AS parsed_ts, p.z = '' AS local_text\n    FROM parts",
    )
    .replace(
        "parsed AS (",
        "parsed_parts AS (",
        1,
    )
    .replace(
        "keyed AS (",
        """parsed AS (
    SELECT * EXCLUDE (parsed_ts, local_text),
        CASE WHEN local_text
             THEN timezone('America/New_York', parsed_ts) AT TIME ZONE 'UTC'
             ELSE parsed_ts END AS event_ts
    FROM parsed_parts
),
keyed AS (""",
        1,
    )
    + """
SELECT turbine_id, period_start, period_start + INTERVAL 24 HOUR AS period_end,
    min_power_mw, max_power_mw, avg_power_mw, power_stddev_mw, reading_count,
    CAST(timezone('America/New_York', timezone('UTC', period_start)) AS DATE) AS period_date
FROM summary"""
)

# Every delivered file ingested once: its first landing and its distinct lines.
INGESTED_FILES_SQL = """
WITH firsts AS (
    SELECT source_file, min(landed_at) AS landed_at FROM file_deliveries GROUP BY source_file
),
lines AS (
    SELECT source_file, count(DISTINCT line_number) AS row_count
    FROM turbine_readings GROUP BY source_file
)
SELECT f.source_file, f.landed_at, coalesce(l.row_count, 0) AS row_count
FROM firsts f LEFT JOIN lines l USING (source_file)"""

PREFERRED_COPY = """CASE WHEN power_output_mw >= 0 THEN 0 ELSE 1 END,
                 power_output_mw ASC NULLS LAST, wind_speed ASC NULLS LAST,
                 wind_direction ASC NULLS LAST, source_file ASC NULLS LAST"""

# Readings of files first landed before 2026-02-15 upserted with those of
# later files: per touched date, keys inserted, updated and unchanged.
UPSERT_OUTCOMES_SQL = f"""
WITH {_PARSE.strip()},
firsts AS (SELECT source_file, min(landed_at) AS first_landed FROM file_deliveries GROUP BY ALL),
keyed AS (
    SELECT trim(p.turbine_id, ' ') AS turbine_id, p.event_ts, p.wind_speed, p.wind_direction,
        p.power_output AS power_output_mw, p.source_file,
        CASE WHEN f.first_landed < TIMESTAMPTZ '2026-02-15 00:00:00+00' THEN 'old' ELSE 'new' END
            AS side
    FROM parsed p JOIN firsts f USING (source_file)
    WHERE p.event_ts IS NOT NULL AND length(trim(p.turbine_id, ' ')) > 0
),
std AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY side, turbine_id, event_ts
                                     ORDER BY {PREFERRED_COPY}) AS rn
        FROM keyed)
    WHERE rn = 1 AND power_output_mw >= 0
),
merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY turbine_id, event_ts
                                     ORDER BY {PREFERRED_COPY}) AS rn
        FROM std)
    WHERE rn = 1
),
outcomes AS (
    SELECT n.turbine_id, n.event_ts,
        CASE WHEN o.turbine_id IS NULL THEN 'inserted'
             WHEN m.wind_speed IS NOT DISTINCT FROM o.wind_speed
              AND m.wind_direction IS NOT DISTINCT FROM o.wind_direction
              AND m.power_output_mw IS NOT DISTINCT FROM o.power_output_mw
              AND m.source_file IS NOT DISTINCT FROM o.source_file THEN 'unchanged'
             ELSE 'updated' END AS change
    FROM std n
    JOIN merged m USING (turbine_id, event_ts)
    LEFT JOIN std o ON o.side = 'old' AND o.turbine_id = n.turbine_id AND o.event_ts = n.event_ts
    WHERE n.side = 'new'
)
SELECT CAST(event_ts AS DATE) AS event_date,
    count(*) FILTER (WHERE change = 'inserted') AS inserted,
    count(*) FILTER (WHERE change = 'updated') AS updated,
    count(*) FILTER (WHERE change = 'unchanged') AS unchanged
FROM outcomes GROUP BY ALL"""
