-- Distinct couriers online per zone, local date and hour.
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
),
sess AS (
    SELECT DISTINCT * FROM courier_sessions
    WHERE activity = 'online' AND store_id IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts
),
sz AS (
    SELECT store_id, zone, metro, launch_date FROM cur
    WHERE NOT contains(upper(zone), 'TEST') AND store_id IN (SELECT store_id FROM delivery_events)
), l AS (
    SELECT z.zone, s.courier_id,
           timezone(coalesce(tz.time_zone, 'America/Los_Angeles'), s.start_ts) AS ls,
           timezone(coalesce(tz.time_zone, 'America/Los_Angeles'), s.end_ts) AS le
    FROM sess s JOIN sz z ON s.store_id = z.store_id LEFT JOIN tz ON s.store_id = tz.store_id
),
h AS (
    SELECT zone, courier_id, CAST(ls AS DATE) AS local_date, hour(ls) AS sh,
           CASE WHEN CAST(le AS DATE) > CAST(ls AS DATE) THEN 24
                ELSE hour(le) + CASE WHEN le = date_trunc('hour', le) THEN 0 ELSE 1 END END AS eh
    FROM l
)
SELECT zone, local_date, CAST(hr AS INT) AS hour, count(DISTINCT courier_id) AS couriers
FROM h, range(sh, eh) t(hr)
GROUP BY zone, local_date, hr
