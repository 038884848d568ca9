-- Per machine, the latest value of each filtered sensor and the current filtered linear prediction.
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
), snap AS (
  SELECT id_macchina,
    arg_max(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV02_VelocitaCoclea",
    arg_max(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV01_VelocitaTamburo",
    arg_max(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV06_PortataPolimero",
    arg_max(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV05_PortataFango' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV05_PortataFango",
    arg_max(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV35_TitoloPolimero"
  FROM d WHERE id_macchina IS NOT NULL GROUP BY id_macchina
), model AS (
  SELECT * FROM model_registry WHERE model_name = 'filtered_ridge' ORDER BY trained_at DESC LIMIT 1
), terms AS (
  SELECT unnest(features) AS sensor, unnest(coefficients) AS coef, unnest(means) AS mu, unnest(stds) AS sd FROM model
), long AS (
  SELECT s.id_macchina, v.sensor, v.x FROM snap s, LATERAL (VALUES
    ('PV02_VelocitàCoclea', "PV02_VelocitaCoclea"),
    ('PV01_VelocitàTamburo', "PV01_VelocitaTamburo"),
    ('PV06_PortataPolimero', "PV06_PortataPolimero"),
    ('PV05_PortataFango', "PV05_PortataFango"),
    ('PV35_TitoloPolimero', "PV35_TitoloPolimero")
  ) AS v(sensor, x)
), pred AS (
  SELECT l.id_macchina, CASE WHEN bool_and(l.x IS NOT NULL AND NOT isnan(l.x))
    THEN (SELECT intercept FROM model) + sum(CASE WHEN t.sd = 0 THEN 0 ELSE t.coef * ((l.x - t.mu) / t.sd) END) END AS prediction
  FROM long l JOIN terms t ON l.sensor = t.sensor GROUP BY l.id_macchina
)
SELECT s.id_macchina, s."PV02_VelocitaCoclea", s."PV01_VelocitaTamburo", s."PV06_PortataPolimero", s."PV05_PortataFango", s."PV35_TitoloPolimero", p.prediction FROM snap s JOIN pred p USING (id_macchina)
