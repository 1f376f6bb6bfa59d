-- Recorded time zone of each store beside the zones that most of its events report.
WITH counted AS (
    SELECT store_id, tz_abbrev, count(*) AS events FROM delivery_events WHERE tz_abbrev IS NOT NULL GROUP BY ALL
),
observed AS (
    SELECT *, CASE WHEN tz_abbrev IN ('ET', 'EST', 'EDT') THEN 'America/New_York'
                   WHEN tz_abbrev IN ('CT', 'CST', 'CDT') THEN 'America/Chicago'
                   WHEN tz_abbrev IN ('MT', 'MDT') THEN 'America/Denver'
                   WHEN tz_abbrev = 'MST' THEN 'America/Phoenix'
                   WHEN tz_abbrev IN ('PT', 'PST', 'PDT') THEN 'America/Los_Angeles' END AS observed_zone
    FROM counted c
    WHERE events = (SELECT max(events) FROM counted o WHERE o.store_id = c.store_id)
),
record AS (
    SELECT store_id, arg_max(struct_pack(z := time_zone), updated_at).z AS recorded_zone
    FROM stores WHERE is_current GROUP BY store_id
)
SELECT store_id, recorded_zone, tz_abbrev, observed_zone, events, recorded_zone = observed_zone AS agrees
FROM observed LEFT JOIN record USING (store_id)
