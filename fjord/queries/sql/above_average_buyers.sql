-- Customers with more bills than the mean count.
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
),
per AS (
    SELECT customer_id, count(billing_id) AS purchase_count, avg(bill_amount) AS avg_purchase_amount
    FROM cb GROUP BY customer_id
)
SELECT * FROM per WHERE purchase_count > (SELECT avg(purchase_count) FROM per)
