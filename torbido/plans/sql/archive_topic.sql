-- Per topic, partition and UTC day: messages, bytes, first and last offset, and the offsets skipped before them.
SELECT topic, partition, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
  sum(octet_length(value)) AS bytes, min("offset") AS first_offset, max("offset") AS last_offset,
  sum(coalesce("offset" - before - 1, 0)) AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS before FROM messages)
GROUP BY ALL
