-- What each customer owes past the due date, by age of the debt, as of 2024-05-19.
WITH parsed AS (
    SELECT * REPLACE (try_cast(trim(bill_amount) AS DOUBLE) AS bill_amount) FROM billing
),
cleaned AS (
    SELECT DISTINCT * REPLACE (coalesce(bill_amount, avg(bill_amount) OVER (PARTITION BY customer_id)) AS bill_amount) FROM parsed
),
overdue AS (
    SELECT *, DATE '2024-05-19' - due_date AS age, coalesce(bill_amount, 0) AS amount FROM cleaned
    WHERE billing_date <= DATE '2024-05-19' AND due_date < DATE '2024-05-19'
      AND (payment_date IS NULL OR payment_date > DATE '2024-05-19')
)
SELECT customer_id, count(*) AS bills,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS owed_30,
       coalesce(sum(amount) FILTER (age > 30 AND age <= 60), 0) AS owed_60,
       coalesce(sum(amount) FILTER (age > 60 AND age <= 90), 0) AS owed_90,
       coalesce(sum(amount) FILTER (age > 90), 0) AS owed_older,
       sum(amount) AS owed, min(due_date) AS oldest_due
FROM overdue GROUP BY customer_id
