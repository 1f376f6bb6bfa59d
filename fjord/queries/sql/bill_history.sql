-- Each bill with the previous amount and running mean to date.
WITH parsed AS (
    SELECT billing_id, customer_id, billing_date, due_date, payment_date,
           TRY_CAST(trim(bill_amount) AS DOUBLE) AS amount
    FROM billing
),
customer_means AS (
    SELECT customer_id, avg(amount) AS mean_amount FROM parsed GROUP BY customer_id
),
cb AS (
    SELECT DISTINCT p.billing_id, p.customer_id, p.billing_date, p.due_date, p.payment_date,
           coalesce(p.amount, m.mean_amount) AS bill_amount
    FROM parsed p LEFT JOIN customer_means m ON p.customer_id IS NOT DISTINCT FROM m.customer_id
)
SELECT customer_id, billing_id, billing_date, bill_amount,
       avg(bill_amount) OVER (PARTITION BY customer_id ORDER BY billing_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_bill_amount,
       lag(bill_amount) OVER (PARTITION BY customer_id
                              ORDER BY billing_date, billing_id NULLS FIRST, bill_amount NULLS FIRST) AS previous_bill_amount
FROM cb
