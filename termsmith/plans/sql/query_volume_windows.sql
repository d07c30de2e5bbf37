-- Searches per UTC hour, dropping those arriving after the hour plus one.
WITH searches AS (SELECT DISTINCT * FROM search_log),
w AS (SELECT time_bucket(INTERVAL 1 hour, issued_at) AS window_start, session_id, received_at FROM searches)
SELECT window_start, window_start + INTERVAL 1 hour AS window_end,
       count(*) FILTER (WHERE received_at < window_start + INTERVAL 2 hour) AS n_searches,
       count(*) FILTER (WHERE received_at >= window_start + INTERVAL 2 hour) AS n_dropped,
       count(DISTINCT session_id) FILTER (WHERE received_at < window_start + INTERVAL 2 hour) AS n_sessions
FROM w GROUP BY window_start
