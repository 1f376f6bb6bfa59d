-- Items, units and value from the newest snapshot per shipment.
WITH ol_all AS (SELECT * FROM order_lines), newest AS (SELECT shipment_id, max(record_ts) AS rts FROM ol_all GROUP BY shipment_id),
cur_lines AS (
    SELECT DISTINCT ON (o.shipment_id, o.line_no) o.*
    FROM ol_all o JOIN newest n ON o.shipment_id = n.shipment_id AND o.record_ts = n.rts
)
SELECT shipment_id,
       count(DISTINCT item_id) FILTER (WHERE qty > 0) AS distinct_items,
       CAST(coalesce(sum(qty) FILTER (WHERE line_status IN ('fulfilled', 'substituted')), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(unit_price) FILTER (WHERE line_status IN ('fulfilled', 'substituted')), 0) AS DECIMAL(18, 2))
           AS price_sum,
       CAST(coalesce(sum(qty * unit_price) FILTER (WHERE line_status IN ('fulfilled', 'substituted')), 0)
            AS DECIMAL(18, 2)) AS gross_value
FROM cur_lines GROUP BY shipment_id
