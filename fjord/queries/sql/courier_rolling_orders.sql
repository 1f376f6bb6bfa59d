-- Distinct orders per roster week and trailing windows.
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
mrc AS (
    SELECT m.*, rc.courier_id, rc.carrier, rc.own_fleet FROM m
    JOIN rc ON m.order_id = rc.order_id AND m.trip_id = rc.trip_id AND m.shipment_id IS NOT DISTINCT FROM rc.shipment_id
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
h0 AS (
    SELECT order_id, shipment_id, max(store_id) AS store_id, max(channel) AS channel, max(client_id) AS client_id,
           max(lower(trim(fulfilment))) AS fulfilment, min(placed_ts) AS placed_ts, max(slot_start) AS slot_start,
           max(slot_end) AS slot_end, max(promise_date) AS promise_date
    FROM order_lines GROUP BY order_id, shipment_id
),
h AS (SELECT h0.*, c.order_created_ts AS release_ts FROM h0 LEFT JOIN created c ON h0.order_id = c.order_id),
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
),
sl AS (
    SELECT m.order_id, m.trip_id, m.shipment_id, x.service_ts,
           CAST(timezone(x.zone, x.service_ts) AS DATE) AS service_date,
           CAST(hour(timezone(x.zone, x.service_ts)) AS INT) AS service_hour,
           CASE WHEN h.release_ts IS NULL THEN NULL WHEN hour(timezone(x.zone, h.release_ts)) >= 16 THEN 1 ELSE 0 END
               AS released_late,
           CASE WHEN ss.status = 'shipped' AND m.at_store_ts IS NULL THEN 1 ELSE 0 END AS converted_to_pickup
    FROM m
    LEFT JOIN h ON m.order_id = h.order_id AND m.shipment_id IS NOT DISTINCT FROM h.shipment_id
    LEFT JOIN tz ON m.store_id = tz.store_id
    LEFT JOIN ss ON m.shipment_id = ss.shipment_id
    CROSS JOIN LATERAL (
        SELECT coalesce(h.slot_start, m.requested_ts, m.first_offer_ts, m.accepted_ts, m.at_store_ts,
                        m.dispatched_ts, m.delivered_ts, m.cancelled_ts, m.order_created_ts) AS service_ts,
               coalesce(tz.time_zone, 'America/Los_Angeles') AS zone
    ) x
),
rows_sl AS (
    SELECT r.*, sl.service_ts, sl.service_date,
           CAST(sl.service_date - CAST(dayofweek(sl.service_date) AS INT) AS DATE) AS week_start
    FROM mrc r JOIN sl ON r.order_id = sl.order_id AND r.trip_id = sl.trip_id
                      AND r.shipment_id IS NOT DISTINCT FROM sl.shipment_id
),
hist AS (SELECT DISTINCT *, coalesce(valid_to, DATE '9999-12-31') AS vto FROM courier_history),
weeks AS (SELECT CAST(d AS DATE) AS week_start FROM range(DATE '2023-12-03', DATE '2024-05-20', INTERVAL 7 DAY) t(d)),
earliest AS (SELECT courier_id, min(valid_from) AS e FROM hist GROUP BY courier_id),
ov AS (
    SELECT h.*, w.week_start FROM hist h JOIN weeks w
      ON h.valid_from <= w.week_start + 6 AND h.vto >= w.week_start
),
ro AS (
    SELECT courier_id, week_start, min(valid_from) AS first_start,
           max(CASE WHEN lower(deactivation) = 'manual' AND vto BETWEEN week_start AND week_start + 6 THEN 1 ELSE 0 END)
               AS deactivated,
           arg_max(store_id, (valid_from, store_id)) AS newest_store
    FROM ov GROUP BY courier_id, week_start
),
latest AS (
    SELECT courier_id, week_start, arg_max(store_id, (service_ts, store_id)) AS store_id
    FROM rows_sl WHERE courier_id IS NOT NULL GROUP BY courier_id, week_start
),
roster AS (SELECT r.courier_id, r.week_start, r.first_start,
       CAST(greatest(floor((r.week_start - 1 - e.e) / 7), 0) AS INT) AS tenure_weeks,
       CASE WHEN e.e BETWEEN r.week_start AND r.week_start + 6 THEN 1 ELSE 0 END AS is_new,
       CAST(r.deactivated AS INT) AS deactivated, coalesce(l.store_id, r.newest_store) AS home_store
FROM ro r JOIN earliest e ON r.courier_id = e.courier_id
LEFT JOIN latest l ON r.courier_id = l.courier_id AND r.week_start = l.week_start
),
cow AS (
    SELECT courier_id, order_id, week_start, bool_or(delivered_ts IS NOT NULL) AS del
    FROM rows_sl WHERE courier_id IS NOT NULL GROUP BY courier_id, order_id, week_start
),
firsts AS (
    SELECT courier_id, week_start, min(service_date) AS first_service_date
    FROM rows_sl WHERE courier_id IS NOT NULL GROUP BY courier_id, week_start
),
rolling AS (
    SELECT r.courier_id, r.week_start,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start = r.week_start) AS orders_week,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start = r.week_start AND c.del) AS delivered_week,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start BETWEEN r.week_start - 7 AND r.week_start) AS orders_2w,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start >= r.week_start - 7 AND c.week_start < r.week_start)
               AS orders_prev_1,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start >= r.week_start - 14 AND c.week_start < r.week_start)
               AS orders_prev_2,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start >= r.week_start - 28 AND c.week_start < r.week_start)
               AS orders_prev_4,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start >= r.week_start - 56 AND c.week_start < r.week_start)
               AS orders_prev_8,
           count(DISTINCT c.order_id) FILTER (WHERE c.week_start >= r.week_start - 112 AND c.week_start < r.week_start)
               AS orders_prev_16,
           max(f.first_service_date) AS first_service_date
    FROM roster r LEFT JOIN cow c ON r.courier_id = c.courier_id
    LEFT JOIN firsts f ON r.courier_id = f.courier_id AND r.week_start = f.week_start
    GROUP BY r.courier_id, r.week_start
)
SELECT * FROM rolling
