-- Milestones in store wall-clock time.
WITH ev_distinct AS (SELECT DISTINCT * FROM delivery_events),
ev_prep AS (
    SELECT *, upper(trim(status)) AS st, regexp_replace(order_id, '-[bB]$', '') AS oid FROM ev_distinct
),
ne_all AS (
    SELECT event_id,
           CASE WHEN oid IS NULL AND st IN ('NUDGE_SENT', 'TASK_CANCELLED') THEN '0' ELSE oid END AS order_id,
           trip_id, shipment_id, st AS status, ts, ingested_at, courier_id, carrier, store_id, channel, client_id,
           picker_type, fulfilment, reason,
           CASE WHEN upper(weight_unit) IN ('L', 'LB', 'LBS') THEN weight
                WHEN upper(weight_unit) IN ('KG', 'KGS') THEN weight * 2.205
                WHEN upper(weight_unit) IN ('OZ', 'OZS') THEN weight / 16 END AS weight_lbs,
           planned_miles, lat, lon, tz_abbrev, pay_component, pay_amount
    FROM ev_prep
    WHERE st <> 'TRIP_DROPPED_V2' AND NOT coalesce(starts_with(upper(trim(client_id)), 'TEST'), false)
),
ne AS (SELECT * FROM ne_all WHERE order_id IS NOT NULL AND order_id <> '' AND trip_id IS NOT NULL),
created AS (SELECT order_id, min(ts) AS order_created_ts FROM ne WHERE status = 'CREATED' GROUP BY order_id),
mrow AS (
    SELECT order_id, trip_id, shipment_id,
           max(store_id) AS store_id, max(channel) AS channel, max(client_id) AS client_id,
           max(ts) FILTER (WHERE status = 'RELEASED') AS released_ts,
           max(ts) FILTER (WHERE status = 'TRIP_REQUESTED') AS req_ts,
           min(ts) FILTER (WHERE status IN ('OFFER_DIRECT', 'OFFER_BROADCAST')) AS first_offer_ts,
           max(ts) FILTER (WHERE status = 'OFFER_ACCEPTED') AS accepted_ts,
           max(ts) FILTER (WHERE status = 'AT_STORE') AS at_store_ts,
           max(ts) FILTER (WHERE status = 'PIN_VERIFIED') AS pin_ts,
           max(ts) FILTER (WHERE status = 'BARCODE_SCANNED') AS scan_ts,
           max(ts) FILTER (WHERE status = 'DISPATCHED') AS dispatched_ts,
           max(ts) FILTER (WHERE status = 'AT_DESTINATION') AS at_destination_ts,
           min(ts) FILTER (WHERE status = 'DELIVERED') AS delivered_ts,
           max(ts) FILTER (WHERE status = 'CANCELLED') AS cancelled_ts,
           max(ts) FILTER (WHERE status = 'RETURNED') AS returned_ts,
           CAST(bool_or(status = 'NUDGE_SENT') AS INT) AS reminder_sent,
           CAST(bool_or(status = 'AUTO_REBOOKED') AS INT) AS auto_rebooked,
           CAST(bool_or(status = 'COLD_CHAIN_ITEM') AS INT) AS cold_chain_item,
           CAST(bool_or(status = 'COLD_CHAIN_BREACH') AS INT) AS cold_chain_breach,
           CAST(bool_or(status = 'PICK_INCOMPLETE') AS INT) AS pick_incomplete
    FROM ne GROUP BY order_id, trip_id, shipment_id
),
m AS (
    SELECT r.order_id, r.trip_id, r.shipment_id, r.store_id, r.channel, r.client_id, c.order_created_ts,
           r.released_ts, coalesce(r.req_ts, r.accepted_ts) AS requested_ts, r.first_offer_ts, r.accepted_ts,
           r.at_store_ts, coalesce(r.pin_ts, r.scan_ts, r.dispatched_ts) AS handover_ts, r.dispatched_ts,
           r.at_destination_ts, r.delivered_ts, r.cancelled_ts, r.returned_ts,
           r.reminder_sent, r.auto_rebooked, r.cold_chain_item, r.cold_chain_breach, r.pick_incomplete
    FROM mrow r LEFT JOIN created c ON r.order_id = c.order_id
),
cur AS (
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
mz AS (
    SELECT m.*, coalesce(tz.time_zone, 'America/Los_Angeles') AS zone FROM m LEFT JOIN tz ON m.store_id = tz.store_id
)
SELECT order_id, trip_id, shipment_id, zone AS time_zone,
       timezone(zone, requested_ts) AS requested_local, timezone(zone, accepted_ts) AS accepted_local,
       timezone(zone, at_store_ts) AS at_store_local, timezone(zone, handover_ts) AS handover_local,
       timezone(zone, dispatched_ts) AS dispatched_local, timezone(zone, delivered_ts) AS delivered_local,
       timezone(zone, cancelled_ts) AS cancelled_local
FROM mz
