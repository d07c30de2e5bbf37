-- One row per search with its delay and lateness.
WITH searches AS (SELECT DISTINCT * FROM search_log)
SELECT query_id, session_id, issued_at, received_at, query_text, k, client,
       floor((epoch_us(received_at) - epoch_us(issued_at)) / 1000000)::BIGINT AS delay_seconds,
       epoch_us(received_at) - epoch_us(issued_at) >= 3600000000 AS late
FROM searches
