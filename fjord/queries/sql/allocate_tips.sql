-- Tips split over the courier's rows of the order.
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
prog AS (
    SELECT order_id, trip_id, shipment_id, courier_id, carrier,
           row_number() OVER (PARTITION BY order_id, trip_id, shipment_id
                              ORDER BY ts DESC, courier_id DESC, carrier DESC NULLS LAST) AS rn
    FROM ne
    WHERE courier_id IS NOT NULL AND status IN ('OFFER_ACCEPTED', 'AT_STORE', 'PIN_VERIFIED', 'BARCODE_SCANNED',
                                               'DISPATCHED', 'AT_DESTINATION', 'DELIVERED', 'RETURNING', 'RETURNED')
),
anyc AS (
    SELECT order_id, trip_id, shipment_id, max(courier_id) AS any_courier, max(carrier) AS any_carrier
    FROM ne GROUP BY order_id, trip_id, shipment_id
),
rc0 AS (
    SELECT a.order_id, a.trip_id, a.shipment_id, coalesce(p.courier_id, a.any_courier) AS courier_id,
           trim(coalesce(p.carrier, a.any_carrier)) AS carrier, m.channel
    FROM anyc a
    LEFT JOIN (SELECT * FROM prog WHERE rn = 1) p
      ON a.order_id = p.order_id AND a.trip_id = p.trip_id AND a.shipment_id IS NOT DISTINCT FROM p.shipment_id
    JOIN m ON a.order_id = m.order_id AND a.trip_id = m.trip_id AND a.shipment_id IS NOT DISTINCT FROM m.shipment_id
),
rc AS (
    SELECT order_id, trip_id, shipment_id, courier_id, carrier,
           CASE WHEN upper(carrier) = 'OWN FLEET' THEN 1
                WHEN carrier IS NOT NULL THEN 0
                WHEN channel = 'partner' THEN CASE WHEN courier_id IS NULL OR contains(courier_id, '@') THEN 1 ELSE 0 END
                ELSE 1 END AS own_fleet
    FROM rc0
),
tp AS (SELECT DISTINCT * FROM payments), tips AS (
    SELECT order_id, courier_id, sum(coalesce(tip, 0)) AS tips FROM tp
    WHERE kind = 'trip_pay' AND order_id IS NOT NULL GROUP BY order_id, courier_id
),
n AS (SELECT order_id, courier_id, count(*) AS n FROM rc WHERE courier_id IS NOT NULL GROUP BY order_id, courier_id)
SELECT r.order_id, r.trip_id, r.shipment_id, r.courier_id, CAST(t.tips AS DOUBLE) / n.n AS tip_share
FROM rc r JOIN n ON r.order_id = n.order_id AND r.courier_id = n.courier_id
JOIN tips t ON r.order_id = t.order_id AND r.courier_id = t.courier_id
