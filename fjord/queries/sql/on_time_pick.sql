-- Picking finished by its deadline, per shipment.
WITH picks AS (
    SELECT shipment_id, max(pick_end) AS pick_end, max(pick_due) AS pick_due, min(pick_start) AS pick_start
    FROM order_lines GROUP BY shipment_id
)
SELECT shipment_id, pick_end, pick_due,
       CASE WHEN pick_end IS NULL THEN NULL
            WHEN date_trunc('minute', pick_end) > date_trunc('minute', pick_due) THEN 0 ELSE 1 END AS on_time_pick
FROM picks
