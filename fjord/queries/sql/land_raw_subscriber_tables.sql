-- Rows landed per raw subscriber source.
WITH counts AS (SELECT 1 AS one)
SELECT 'billing' AS table_name, (SELECT count(*) FROM billing) AS rows_written
UNION ALL SELECT 'customer_information', (SELECT count(*) FROM customer_information)
UNION ALL SELECT 'customer_rating', (SELECT count(*) FROM customer_rating)
UNION ALL SELECT 'device_information', (SELECT count(*) FROM device_information)
