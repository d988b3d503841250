SELECT request_id, count(*)::BIGINT AS orders, count_if(is_success)::BIGINT AS successes,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM orders WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2
