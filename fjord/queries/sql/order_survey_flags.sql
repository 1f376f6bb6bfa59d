-- Order-level survey form per order: score, promoter / passive / detractor flags, comment.
WITH a AS (SELECT DISTINCT * FROM survey_answers WHERE form = 'order_nps'),
per AS (
    SELECT order_id,
           max(CASE WHEN question = 'nps' AND regexp_full_match(trim(answer), '[0-9]+')
                         AND TRY_CAST(trim(answer) AS INT) BETWEEN 0 AND 10
                    THEN TRY_CAST(trim(answer) AS INT) END) AS nps_score,
           max(CASE WHEN question = 'comment' THEN answer END) AS comment,
           max(answered_on) AS answered_on
    FROM a GROUP BY order_id
)
SELECT order_id, nps_score,
       CASE WHEN nps_score IS NULL THEN NULL WHEN nps_score >= 9 THEN 1 ELSE 0 END AS promoter,
       CASE WHEN nps_score IS NULL THEN NULL WHEN nps_score BETWEEN 7 AND 8 THEN 1 ELSE 0 END AS passive,
       CASE WHEN nps_score IS NULL THEN NULL WHEN nps_score <= 6 THEN 1 ELSE 0 END AS detractor,
       comment, answered_on
FROM per
