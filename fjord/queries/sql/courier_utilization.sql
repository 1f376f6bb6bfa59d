-- Work and online minutes per courier and day.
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
s AS (
    SELECT DISTINCT courier_id, start_ts, end_ts FROM courier_sessions
    WHERE activity = 'online' AND end_ts IS NOT NULL AND epoch_us(end_ts - start_ts) >= 300000000
),
c AS (
    SELECT s.courier_id, s.start_ts, s.end_ts,
           count(e.event_id) FILTER (WHERE e.status = 'OFFER_DIRECT') AS direct_offers,
           count(e.event_id) FILTER (WHERE e.status = 'OFFER_BROADCAST') AS broadcasts,
           count(e.event_id) FILTER (WHERE e.status = 'OFFER_ACCEPTED') AS accepted
    FROM s LEFT JOIN ne e ON e.courier_id = s.courier_id AND e.ts BETWEEN s.start_ts AND s.end_ts
         AND e.status IN ('OFFER_DIRECT', 'OFFER_BROADCAST', 'OFFER_ACCEPTED')
    GROUP BY s.courier_id, s.start_ts, s.end_ts
),
es AS (
    SELECT * FROM c
    WHERE NOT ((direct_offers > 0 AND accepted = 0) OR (direct_offers = 0 AND broadcasts > 3 AND accepted = 0))
),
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
mrc AS (
    SELECT m.*, rc.courier_id, rc.carrier, rc.own_fleet FROM m
    JOIN rc ON m.order_id = rc.order_id AND m.trip_id = rc.trip_id AND m.shipment_id IS NOT DISTINCT FROM rc.shipment_id
),
trip_last AS (SELECT trip_id, max(ts) AS last_ts FROM ne GROUP BY trip_id),
sp0 AS (
    SELECT trip_id, courier_id,
           min(least(requested_ts, accepted_ts, at_store_ts, handover_ts, dispatched_ts)) AS span_start,
           max(greatest(requested_ts, accepted_ts, at_store_ts, handover_ts, dispatched_ts, at_destination_ts,
                        delivered_ts, returned_ts, cancelled_ts)) AS e0,
           bool_or(channel = 'courier_picked') AS has_cp,
           min(dispatched_ts) FILTER (WHERE channel = 'courier_picked') AS cp_dispatch,
           max(greatest(handover_ts, dispatched_ts)) AS handover
    FROM mrc WHERE courier_id IS NOT NULL GROUP BY trip_id, courier_id
),
sp1 AS (
    SELECT sp0.*, CASE WHEN e0 = span_start THEN t.last_ts ELSE e0 END AS e1
    FROM sp0 LEFT JOIN trip_last t ON sp0.trip_id = t.trip_id
    WHERE span_start IS NOT NULL AND e0 IS NOT NULL
),
sp2 AS (
    SELECT *, CASE WHEN epoch_us(e1 - span_start) > CAST(180 AS BIGINT) * 60000000 THEN span_start + INTERVAL 180 MINUTE ELSE e1 END
        AS span_end
    FROM sp1
),
spans AS (
    SELECT trip_id, courier_id, span_start, span_end,
           CASE WHEN has_cp THEN coalesce(cp_dispatch, span_end) ELSE handover END AS pickup_end
    FROM sp2
), m1 AS (
    SELECT sp.*, es.start_ts AS s_start, es.end_ts AS s_end,
           row_number() OVER (PARTITION BY sp.trip_id, sp.courier_id ORDER BY es.start_ts, es.end_ts) AS rn
    FROM spans sp JOIN es ON sp.courier_id = es.courier_id AND sp.span_start BETWEEN es.start_ts AND es.end_ts
),
ps AS (
    SELECT courier_id, s_start, s_end, max(span_end) AS ext,
           sum(epoch_us(span_end - span_start) / 60000000.0) AS work,
           sum(epoch_us(pickup_end - span_start) / 60000000.0) AS pick
    FROM m1 WHERE rn = 1 GROUP BY courier_id, s_start, s_end
),
su AS (
    SELECT es.courier_id, es.start_ts,
           epoch_us(greatest(es.end_ts, coalesce(ps.ext, es.end_ts)) - es.start_ts) / 60000000.0 AS online_min,
           coalesce(ps.work, 0.0) AS work_min, least(coalesce(ps.pick, 0.0), coalesce(ps.work, 0.0)) AS pickup_min
    FROM es LEFT JOIN ps ON es.courier_id = ps.courier_id AND es.start_ts = ps.s_start AND es.end_ts = ps.s_end
),
s2 AS (SELECT * FROM su WHERE work_min >= 0),
lim AS (SELECT quantile_cont(online_min, 0.995) AS po, quantile_cont(work_min, 0.995) AS pw FROM s2),
s3 AS (SELECT s2.* FROM s2, lim WHERE NOT (online_min > po AND work_min > pw))
SELECT courier_id, CAST(start_ts AS DATE) AS work_date, sum(online_min) AS online_min, sum(work_min) AS work_min,
       sum(pickup_min) AS pickup_min, sum(work_min) / nullif(sum(online_min), 0) AS utilization
FROM s3 GROUP BY courier_id, CAST(start_ts AS DATE)
