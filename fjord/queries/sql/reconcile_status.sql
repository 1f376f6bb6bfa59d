-- Final shipment status.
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
ol AS (SELECT DISTINCT * FROM order_lines),
ol_newest AS (SELECT shipment_id, max(record_ts) AS rts FROM ol GROUP BY shipment_id),
ol_snap AS (SELECT o.* FROM ol o JOIN ol_newest n ON o.shipment_id = n.shipment_id AND o.record_ts = n.rts),
ol_due AS (SELECT shipment_id, max(pick_due) AS pick_due FROM ol GROUP BY shipment_id),
ss AS (
    SELECT s.shipment_id, max(s.order_id) AS order_id, max(s.record_ts) AS record_ts,
           CASE WHEN contains(lower(max(s.shipment_status)), 'cancel') THEN 'cancelled'
                WHEN contains(lower(max(s.shipment_status)), 'ship') THEN 'shipped'
                WHEN contains(lower(max(s.shipment_status)), 'creat') THEN 'created' END AS status,
           max(s.cancel_reason) AS cancel_reason, max(d.pick_due) AS pick_due
    FROM ol_snap s JOIN ol_due d ON s.shipment_id = d.shipment_id
    GROUP BY s.shipment_id
), ord AS (
    SELECT order_id, max(channel) AS channel,
           bool_or(delivered_ts IS NOT NULL OR returned_ts IS NOT NULL) AS done
    FROM m GROUP BY order_id
),
shp AS (
    SELECT shipment_id, bool_or(delivered_ts IS NOT NULL) AS delivered FROM m
    WHERE shipment_id IS NOT NULL GROUP BY shipment_id
),
cp AS (
    SELECT DISTINCT order_id, shipment_id FROM m WHERE channel = 'courier_picked' AND at_store_ts IS NOT NULL
)
SELECT s.order_id, s.shipment_id,
       CASE WHEN shp.shipment_id IS NULL THEN s.status
            WHEN (ord.channel IN ('courier_picked', 'partner') AND ord.done)
                 OR (ord.channel = 'courier_picked' AND s.status = 'shipped') THEN 'shipped'
            WHEN s.status = 'cancelled' AND NOT shp.delivered
                 AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.order_id = s.order_id
                                 AND cp.shipment_id IS DISTINCT FROM s.shipment_id) THEN 'cancelled'
            WHEN s.status = 'cancelled' THEN 'shipped'
            ELSE s.status END AS final_status
FROM ss s LEFT JOIN shp ON s.shipment_id = shp.shipment_id LEFT JOIN ord ON s.order_id = ord.order_id
