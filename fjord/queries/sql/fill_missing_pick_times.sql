-- Order lines with missing pick times filled from the shipment.
WITH ol_all AS (SELECT * FROM order_lines), d AS (SELECT DISTINCT * FROM order_lines)
SELECT shipment_id, line_no, record_ts,
       coalesce(pick_start, max(pick_start) OVER (PARTITION BY shipment_id)) AS pick_start,
       coalesce(pick_end, max(pick_end) OVER (PARTITION BY shipment_id)) AS pick_end,
       coalesce(pick_due, max(pick_due) OVER (PARTITION BY shipment_id)) AS pick_due
FROM d
