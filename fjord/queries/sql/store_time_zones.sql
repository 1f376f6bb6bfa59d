-- Time zone of every store.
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
)
SELECT * FROM tz
