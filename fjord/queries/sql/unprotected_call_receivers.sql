-- Customers without fraud prevention who received suspected fraud calls.
WITH metrics AS (
    SELECT receiver_number, count(*) AS calls, count(*) FILTER (user_reported) AS user_reported
    FROM fraud_calls WHERE call_id IS NOT NULL GROUP BY receiver_number
),
customers AS (
    SELECT customer_id, CASE WHEN length(customer_phone::VARCHAR) >= 10 THEN customer_phone END AS customer_phone,
           replace(lower(trim(value_segment)), ' ', '_') AS tier
    FROM customer_information WHERE customer_id IS NOT NULL
),
protected AS (
    SELECT customer_id FROM customers WHERE tier IN (
        SELECT replace(lower(trim(tier)), ' ', '_') FROM plans WHERE lower(trim(fraudprevention)) = 'yes')
)
SELECT DISTINCT customer_id, customer_phone, calls, user_reported
FROM customers JOIN metrics ON customer_phone = receiver_number
WHERE customer_id NOT IN (SELECT customer_id FROM protected)
