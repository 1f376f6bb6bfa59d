-- Trip pay, bonus and shopping pay split over the trip's rows.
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
tp AS (SELECT DISTINCT * FROM payments), pay AS (
    SELECT trip_id, courier_id, sum(amount) AS total, sum(coalesce(bonus, 0)) AS bonus
    FROM tp WHERE kind = 'trip_pay' GROUP BY trip_id, courier_id
),
shop AS (
    SELECT trip_id, max(pay_amount) FILTER (WHERE lower(trim(pay_component)) = 'shop') AS shop
    FROM ne WHERE status = 'PAY_UPDATE' GROUP BY trip_id
),
n AS (SELECT trip_id, count(*) AS n, count(*) FILTER (WHERE channel = 'courier_picked') AS n_cp FROM m GROUP BY trip_id)
SELECT m.order_id, m.trip_id, m.shipment_id, p.courier_id,
       CAST(p.total - p.bonus AS DOUBLE) / n.n AS base_pay, CAST(p.bonus AS DOUBLE) / n.n AS bonus_pay,
       CASE WHEN m.channel = 'courier_picked' THEN CAST(coalesce(s.shop, 0) AS DOUBLE) / n.n_cp ELSE 0.0 END AS shop_pay
FROM m JOIN n ON m.trip_id = n.trip_id JOIN pay p ON m.trip_id = p.trip_id LEFT JOIN shop s ON m.trip_id = s.trip_id
