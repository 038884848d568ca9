-- Payloads delivered more than once.
SELECT value, CAST(count(*) AS BIGINT) AS deliveries, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
  arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM messages GROUP BY value HAVING count(*) >= 2
