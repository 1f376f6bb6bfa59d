-- Newest status per shipment.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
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
)
SELECT * FROM ss
