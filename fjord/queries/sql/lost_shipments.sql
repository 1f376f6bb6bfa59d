-- Shipments that were cancelled for good, among orders that no courier picked and delivered.
WITH delivered AS (
    SELECT regexp_replace(order_id, '-[bB]$', '') AS order_id, shipment_id, lower(trim(picker_type)) AS picker
    FROM delivery_events
    WHERE upper(trim(status)) = 'DELIVERED' AND order_id <> '' AND trip_id IS NOT NULL
      AND NOT coalesce(starts_with(upper(trim(client_id)), 'TEST'), false)
),
newest AS (
    SELECT shipment_id, arg_max(struct_pack(o := order_id, s := lower(shipment_status)), record_ts) AS n
    FROM order_lines GROUP BY shipment_id
)
SELECT n.o AS order_id, shipment_id,
       CAST(n.s LIKE '%cancel%' AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.shipment_id = newest.shipment_id)
            AS INT) AS lost
FROM newest
WHERE n.o NOT IN (SELECT order_id FROM delivered WHERE picker = 'courier')
