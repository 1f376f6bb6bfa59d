-- Cleaned call stream.
WITH calls AS (
    SELECT call_id, receiver_number, suspected_reason, user_reported,
           try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
           try_strptime(end_time, '%Y-%m-%d %H:%M:%S') AS end_time,
           try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_timestamp,
           try_strptime(eventprocessedutctime, '%Y-%m-%d %H:%M:%S') AS eventprocessedutctime,
           try_strptime(eventenqueuedutctime, '%Y-%m-%d %H:%M:%S') AS eventenqueuedutctime
    FROM fraud_calls WHERE call_id IS NOT NULL
),
metrics AS (
    SELECT receiver_number, suspected_reason, count(receiver_number) AS count_of_suspected_reasons,
           count(*) FILTER (WHERE user_reported) AS times_user_reported,
           sum(epoch_us(end_time - start_time) / 1000000.0) AS total_call_duration_seconds
    FROM calls GROUP BY receiver_number, suspected_reason
)
SELECT * FROM calls
