"""Reference SQL (DuckDB dialect) for the upkeep queries, like that in ``core_sql``."""

from windward.plans.core_sql import PARSED_EVENT_TIMES_CTE

_KNOWN = f"""
WITH {PARSED_EVENT_TIMES_CTE},
registered AS (
    SELECT turbine_id, arg_max(site_code, valid_from) AS site_code,
           max_by(struct_pack(code := model_code), valid_from).code AS model_code
    FROM turbine_registry GROUP BY 1
),
known AS (
    SELECT r.turbine_id, r.site_code, r.model_code, p.event_ts, p.wind_speed, p.wind_direction, p.power_output
    FROM parsed p JOIN registered r ON trim(p.turbine_id, ' ') = r.turbine_id
    WHERE p.event_ts IS NOT NULL
)"""

SITE_OUTAGES_SQL = (
    _KNOWN
    + """,
times AS (SELECT DISTINCT turbine_id, site_code, event_ts FROM known),
steps AS (
    SELECT site_code, event_ts AS s,
        coalesce(lead(event_ts) OVER (PARTITION BY turbine_id ORDER BY event_ts),
                 (SELECT max(event_ts) FROM times)) AS e
    FROM times
),
silent AS (SELECT * FROM steps WHERE e - s > INTERVAL 3 HOUR),
moments AS (SELECT site_code, s AS t FROM silent UNION SELECT site_code, e FROM silent),
levels AS (
    SELECT m.site_code, m.t, count(o.s) AS n
    FROM moments m LEFT JOIN silent o ON o.site_code = m.site_code AND o.s <= m.t AND m.t < o.e
    GROUP BY 1, 2
),
most AS (SELECT site_code, max(n) AS n FROM levels GROUP BY 1),
starts AS (
    SELECT site_code, n, min(t) AS t FROM levels JOIN most USING (site_code, n) GROUP BY 1, 2
)
SELECT site_code, count(*) AS outages, sum(epoch_us(e) - epoch_us(s)) / 3.6e9 AS outage_hours,
    any_value(starts.n) AS most_out, any_value(starts.t) AS most_out_from,
    (SELECT min(l.t) FROM levels l
     WHERE l.site_code = silent.site_code AND l.t > any_value(starts.t) AND l.n <> any_value(starts.n)
    ) AS most_out_until
FROM silent JOIN starts USING (site_code) GROUP BY site_code"""
)

REGISTRY_MODEL_AUDIT_SQL = (
    _KNOWN
    + """,
strong AS (
    SELECT turbine_id, any_value(model_code) AS registered, event_ts, min(power_output) AS power
    FROM known
    WHERE wind_speed >= (SELECT max(rated_speed) FROM turbine_models)
      AND wind_speed <= (SELECT min(cut_out_speed) FROM turbine_models)
      AND power_output >= 0 AND isfinite(power_output)
    GROUP BY turbine_id, event_ts
),
medians AS (
    SELECT turbine_id, any_value(registered) AS registered, count(*) AS readings, median(power) AS observed
    FROM strong GROUP BY 1
),
nearest AS (
    SELECT turbine_id, model_code, row_number() OVER (
        PARTITION BY turbine_id ORDER BY abs(observed - rated_power_mw), rated_power_mw, model_code) AS place
    FROM medians, turbine_models
)
SELECT turbine_id, registered AS registered_model_code, readings, observed AS observed_power_mw,
    model_code AS likely_model_code, coalesce(registered = model_code, false) AS agrees
FROM medians JOIN nearest USING (turbine_id) WHERE place = 1"""
)

WIND_VANE_OFFSETS_SQL = (
    _KNOWN
    + """,
shown AS (
    SELECT DISTINCT turbine_id, site_code, event_ts, wind_direction FROM known
    WHERE wind_direction >= 0 AND wind_direction < 360
),
hourly AS (
    SELECT turbine_id, site_code, date_trunc('hour', event_ts) AS h,
        sum(sin(radians(wind_direction))) AS y, sum(cos(radians(wind_direction))) AS x
    FROM shown GROUP BY ALL
),
own AS (SELECT turbine_id, site_code, h, atan2(y, x) AS a FROM hourly WHERE sqrt(x * x + y * y) >= 1e-9),
others AS (
    SELECT o.turbine_id, o.h, any_value(o.a) AS a, sum(sin(p.a)) AS y, sum(cos(p.a)) AS x
    FROM own o JOIN own p ON p.site_code = o.site_code AND p.h = o.h AND p.turbine_id <> o.turbine_id
    GROUP BY 1, 2
),
differences AS (SELECT turbine_id, a - atan2(y, x) AS d FROM others WHERE sqrt(x * x + y * y) >= 1e-9),
sums AS (SELECT turbine_id, count(*) AS hours, sum(sin(d)) AS y, sum(cos(d)) AS x FROM differences GROUP BY 1)
SELECT turbine_id, hours, CASE WHEN sqrt(x * x + y * y) >= 1e-9 THEN degrees(atan2(y, x)) END AS offset_deg
FROM sums"""
)

_BARE = r"""lower(regexp_replace(turbine_id, '^[\s\x{85}\x{A0}]+|[\s\x{85}\x{A0}]+$', '', 'g'))"""

MISSPELT_READINGS_SQL = f"""
WITH {PARSED_EVENT_TIMES_CTE},
ids AS (SELECT DISTINCT turbine_id, {_BARE} AS bare FROM turbine_registry),
usable AS (SELECT *, {_BARE} AS bare FROM parsed WHERE event_ts IS NOT NULL AND power_output >= 0),
own AS (SELECT i.turbine_id, event_ts FROM usable u JOIN ids i ON trim(u.turbine_id, ' ') = i.turbine_id),
wrong AS (
    SELECT * FROM usable WHERE trim(turbine_id, ' ') NOT IN (SELECT turbine_id FROM ids)
),
meant AS (
    SELECT i.turbine_id, u.event_ts, u.turbine_id AS sent_id, u.wind_speed, u.wind_direction, u.power_output
    FROM wrong u JOIN (SELECT bare, min(turbine_id) AS turbine_id FROM ids GROUP BY 1 HAVING count(*) = 1) i
        USING (bare)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id, event_ts ORDER BY power_output NULLS LAST,
        wind_speed NULLS LAST, wind_direction NULLS LAST, sent_id) AS place
    FROM meant ANTI JOIN own USING (turbine_id, event_ts)
)
SELECT * EXCLUDE (place) FROM placed WHERE place = 1"""
