-- Online sessions of five minutes or more with offer counts, without ignored offers.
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
ne AS (SELECT * FROM ne_all WHERE order_id IS NOT NULL AND order_id <> '' AND trip_id IS NOT NULL), s AS (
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
)
SELECT * FROM c
WHERE NOT ((direct_offers > 0 AND accepted = 0) OR (direct_offers = 0 AND broadcasts > 3 AND accepted = 0))
