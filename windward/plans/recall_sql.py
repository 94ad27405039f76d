"""Reference SQL (DuckDB dialect) for the recall of deliveries."""

from windward.plans.core_sql import PARSED_EVENT_TIMES_CTE, PREFERRED_COPY

# Turbines' days that change when the files delivered only by gw-00-07 are withdrawn.
RECALLED_DAYS_SQL = f"""
WITH {PARSED_EVENT_TIMES_CTE},
files AS (
    SELECT source_file, bool_and(gateway = 'gw-00-07') AS recalled
    FROM file_deliveries GROUP BY source_file
),
sides AS (
    SELECT unnest(CASE WHEN f.recalled THEN ['before'] ELSE ['before', 'after'] END) AS side,
        trim(p.turbine_id, ' ') AS turbine_id, p.event_ts, p.wind_speed, p.wind_direction,
        p.power_output AS power_output_mw, p.source_file
    FROM parsed p JOIN files f USING (source_file)
    WHERE p.event_ts IS NOT NULL AND length(trim(p.turbine_id, ' ')) > 0
),
kept AS (
    SELECT *, count(*) FILTER (WHERE wind_speed BETWEEN 0 AND 75) OVER own AS speeds,
        count(*) FILTER (WHERE wind_direction >= 0 AND wind_direction < 360) OVER own AS directions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY side, turbine_id, event_ts ORDER BY {PREFERRED_COPY}) AS rn
        FROM sides)
    WHERE rn = 1 AND power_output_mw >= 0
    WINDOW own AS (PARTITION BY side, turbine_id)
),
fillable AS (SELECT * FROM kept WHERE speeds > 0 AND directions > 0)
SELECT b.turbine_id, CAST(b.event_ts AS DATE) AS day,
    count(*) AS readings_before, count(a.turbine_id) AS readings_after,
    avg(b.power_output_mw) AS avg_power_before_mw, avg(a.power_output_mw) AS avg_power_after_mw
FROM fillable b
LEFT JOIN fillable a
    ON a.side = 'after' AND a.turbine_id = b.turbine_id AND a.event_ts = b.event_ts
WHERE b.side = 'before'
GROUP BY ALL
HAVING bool_or(a.power_output_mw IS DISTINCT FROM b.power_output_mw)"""
