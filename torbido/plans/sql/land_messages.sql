-- Landable messages as readings, one per id, earliest arrival kept.
WITH m AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival, try(decode(value)) AS s FROM messages
), v AS (
  SELECT "partition", "offset", arrival, CASE WHEN json_valid(s) THEN s END AS s FROM m
), o AS (
  SELECT "partition", "offset", arrival, coalesce(json_type(s) = 'OBJECT', false) AS ok,
    CASE WHEN json_type(s) = 'OBJECT' THEN s END AS s
  FROM v
), d AS (
  SELECT "partition", "offset", arrival, ok,
    CASE WHEN ok THEN json_extract_string(s, '$.id') END AS id,
    CASE WHEN ok THEN json_extract_string(s, '$.id_macchina') END AS id_macchina,
    CASE WHEN ok THEN CASE
      WHEN json_type(s, '$.valore') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(s, '$.valore') AS DOUBLE)
      WHEN json_type(s, '$.valore') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(s, '$.valore')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
        THEN CAST(trim(json_extract_string(s, '$.valore')) AS DOUBLE) END END AS valore,
    json_type(s, '$.valore') AS valore_type,
    CASE WHEN ok AND json_type(s, '$.data_registrazione') = 'VARCHAR' THEN CASE
      WHEN regexp_matches(json_extract_string(s, '$.data_registrazione'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN CAST(CAST(json_extract_string(s, '$.data_registrazione') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_matches(json_extract_string(s, '$.data_registrazione'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN CAST(json_extract_string(s, '$.data_registrazione') AS TIMESTAMP) END END AS data_registrazione,
    json_type(s, '$.data_registrazione') AS time_type,
    CASE WHEN ok AND json_type(s, '$.createdAt') = 'VARCHAR' THEN CASE
      WHEN regexp_matches(json_extract_string(s, '$.createdAt'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN CAST(CAST(json_extract_string(s, '$.createdAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_matches(json_extract_string(s, '$.createdAt'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN CAST(json_extract_string(s, '$.createdAt') AS TIMESTAMP) END END AS createdAt,
    CASE WHEN ok AND json_type(s, '$.updatedAt') = 'VARCHAR' THEN CASE
      WHEN regexp_matches(json_extract_string(s, '$.updatedAt'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN CAST(CAST(json_extract_string(s, '$.updatedAt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      WHEN regexp_matches(json_extract_string(s, '$.updatedAt'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN CAST(json_extract_string(s, '$.updatedAt') AS TIMESTAMP) END END AS updatedAt,
    CASE WHEN ok THEN json_extract_string(s, '$.nome_parametro') END AS nome_parametro,
    CASE WHEN ok THEN json_extract_string(s, '$.tipo_dato') END AS tipo_dato
  FROM o
), good AS (
  SELECT * FROM d WHERE ok AND id IS NOT NULL AND id_macchina IS NOT NULL AND nome_parametro IS NOT NULL
    AND data_registrazione IS NOT NULL
    AND NOT (valore_type IS NOT NULL AND valore_type <> 'NULL' AND valore IS NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival, "partition", "offset") AS rn FROM good
)
SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato,
  "partition", "offset", arrival
FROM ranked WHERE rn = 1
