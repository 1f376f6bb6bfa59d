-- Pay components per trip from the event log.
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
ne AS (SELECT * FROM ne_all WHERE order_id IS NOT NULL AND order_id <> '' AND trip_id IS NOT NULL)
SELECT trip_id,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'base'), 0) AS DECIMAL(18, 2)) AS base,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'distance'), 0) AS DECIMAL(18, 2)) AS distance,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'wait'), 0) AS DECIMAL(18, 2)) AS wait,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'shop'), 0) AS DECIMAL(18, 2)) AS shop,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'peak'), 0) AS DECIMAL(18, 2)) AS peak,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'heavy'), 0) AS DECIMAL(18, 2)) AS heavy,
  CAST(coalesce(max(pay_amount) FILTER (WHERE c = 'toll'), 0) AS DECIMAL(18, 2)) AS toll,
  CAST(coalesce(min(pay_amount) FILTER (WHERE c = 'adjustment'), 0) AS DECIMAL(18, 2)) AS adjustment
FROM (SELECT trip_id, pay_amount, lower(trim(pay_component)) AS c FROM ne WHERE status = 'PAY_UPDATE') x
GROUP BY trip_id
