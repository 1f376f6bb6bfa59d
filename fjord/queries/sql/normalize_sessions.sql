-- Online sessions in store time, clamped to 05:00-22:00.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS rn
        FROM stores WHERE is_current
    ) x WHERE rn = 1
),
obs AS (
    SELECT store_id, tz_abbrev FROM (
        SELECT store_id, tz_abbrev, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, tz_abbrev) AS rn
        FROM delivery_events WHERE tz_abbrev IS NOT NULL GROUP BY store_id, tz_abbrev
    ) x WHERE rn = 1
),
store_ids AS (SELECT store_id FROM stores UNION SELECT store_id FROM delivery_events),
tz AS (
    SELECT i.store_id,
           coalesce(c.time_zone,
                    CASE WHEN o.tz_abbrev IN ('ET', 'EST', 'EDT') THEN 'America/New_York'
                         WHEN o.tz_abbrev IN ('CT', 'CST', 'CDT') THEN 'America/Chicago'
                         WHEN o.tz_abbrev IN ('MT', 'MDT') THEN 'America/Denver'
                         WHEN o.tz_abbrev = 'MST' THEN 'America/Phoenix'
                         ELSE 'America/Los_Angeles' END) AS time_zone,
           CASE WHEN c.time_zone IS NOT NULL THEN 'store' WHEN o.tz_abbrev IS NOT NULL THEN 'observed'
                ELSE 'default' END AS source
    FROM store_ids i LEFT JOIN cur c ON i.store_id = c.store_id LEFT JOIN obs o ON i.store_id = o.store_id
), s AS (
    SELECT DISTINCT * FROM courier_sessions
    WHERE lower(trim(activity)) = 'online' AND store_id IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts
),
l AS (
    SELECT s.courier_id, s.store_id, s.start_ts, s.end_ts,
           timezone(coalesce(tz.time_zone, 'America/Los_Angeles'), s.start_ts) AS ls,
           timezone(coalesce(tz.time_zone, 'America/Los_Angeles'), s.end_ts) AS le
    FROM s LEFT JOIN tz ON s.store_id = tz.store_id
),
e AS (SELECT *, hour(le) + CASE WHEN le = date_trunc('hour', le) THEN 0 ELSE 1 END AS eh FROM l)
SELECT courier_id, store_id, start_ts, end_ts,
       CASE WHEN hour(ls) < 5 THEN date_trunc('day', ls) + INTERVAL 5 HOUR ELSE ls END AS local_start,
       CASE WHEN eh > 22 THEN date_trunc('day', le) + INTERVAL 22 HOUR ELSE le END AS local_end,
       CAST(CASE WHEN hour(ls) < 5 THEN 5 ELSE hour(ls) END AS INT) AS start_hour,
       CAST(CASE WHEN eh > 22 THEN 22 ELSE eh END AS INT) AS end_hour
FROM e
