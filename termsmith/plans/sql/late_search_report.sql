-- Lateness of log rows per UTC day of issue.
WITH searches AS (SELECT DISTINCT * FROM search_log)
SELECT CAST(issued_at AS DATE) AS day, count(*) AS n_searches,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(issued_at) >= 3600000000) AS n_late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(issued_at) >= 86400000000) AS n_late_1d,
       floor(max(epoch_us(received_at) - epoch_us(issued_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM searches GROUP BY 1
