-- Survey answers pivoted per shipment.
WITH ol_all AS (SELECT * FROM order_lines), a AS (SELECT DISTINCT * FROM survey_answers WHERE shipment_id IS NOT NULL),
b AS (SELECT *, lower(trim(answer)) AS ans FROM a)
SELECT shipment_id,
       max(CASE WHEN form = 'short' AND question = 'satisfied' AND ans = '2' THEN 1
                WHEN form = 'long' AND question = 'csat_score' AND ans IN ('4', '5') THEN 1
                WHEN ((form = 'short' AND question = 'satisfied') OR (form = 'long' AND question = 'csat_score'))
                     AND ans IS NOT NULL THEN 0 END) AS satisfied,
       CASE max(CASE WHEN question = 'on_time' AND ans = 'yes' THEN 2 WHEN question = 'on_time' AND ans = 'no' THEN 1 END)
            WHEN 2 THEN 1 WHEN 1 THEN 0 END AS on_time,
       CASE max(CASE WHEN question = 'courier_friendly' AND ans = 'yes' THEN 2
                     WHEN question = 'courier_friendly' AND ans = 'no' THEN 1 END)
            WHEN 2 THEN 1 WHEN 1 THEN 0 END AS courier_friendly,
       max(CASE WHEN question = 'comment' THEN answer END) AS comment
FROM b GROUP BY shipment_id
