-- Served stores with their current non-test zone.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS rn
        FROM stores WHERE is_current
    ) x WHERE rn = 1
),
sz AS (
    SELECT store_id, zone, metro, launch_date FROM cur
    WHERE NOT contains(upper(zone), 'TEST') AND store_id IN (SELECT store_id FROM delivery_events)
)
SELECT * FROM sz
