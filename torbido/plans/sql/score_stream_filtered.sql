-- The filtered linear model on the frozen first-value snapshot.
WITH m AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival, try(decode(value)) AS s FROM messages
), v AS (
  SELECT "partition", "offset", arrival, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS s FROM m
), d AS (
  SELECT "partition", "offset", arrival, json_extract_string(s, '$.nome_parametro') AS nome_parametro,
    CASE WHEN json_type(s, '$.valore') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(s, '$.valore') AS DOUBLE) END AS valore
  FROM v
), snap AS (
  SELECT
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea' AND valore IS NOT NULL) AS "PV02_VelocitaCoclea",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo' AND valore IS NOT NULL) AS "PV01_VelocitaTamburo",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero' AND valore IS NOT NULL) AS "PV06_PortataPolimero",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV05_PortataFango' AND valore IS NOT NULL) AS "PV05_PortataFango",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero' AND valore IS NOT NULL) AS "PV35_TitoloPolimero"
  FROM d
), model AS (
  SELECT * FROM model_registry WHERE model_name = 'filtered_ridge' ORDER BY trained_at DESC LIMIT 1
), terms AS (
  SELECT unnest(features) AS sensor, unnest(coefficients) AS coef, unnest(means) AS mu, unnest(stds) AS sd FROM model
), long AS (
  SELECT v.sensor, v.x FROM snap, LATERAL (VALUES
    ('PV02_VelocitàCoclea', "PV02_VelocitaCoclea"),
    ('PV01_VelocitàTamburo', "PV01_VelocitaTamburo"),
    ('PV06_PortataPolimero', "PV06_PortataPolimero"),
    ('PV05_PortataFango', "PV05_PortataFango"),
    ('PV35_TitoloPolimero', "PV35_TitoloPolimero")
  ) AS v(sensor, x)
), pred AS (
  SELECT CASE WHEN bool_and(l.x IS NOT NULL AND NOT isnan(l.x))
    THEN (SELECT intercept FROM model) + sum(CASE WHEN t.sd = 0 THEN 0 ELSE t.coef * ((l.x - t.mu) / t.sd) END)
    ELSE CAST('NaN' AS DOUBLE) END AS prediction
  FROM long l JOIN terms t ON l.sensor = t.sensor
)
SELECT "PV02_VelocitaCoclea", "PV01_VelocitaTamburo", "PV06_PortataPolimero", "PV05_PortataFango", "PV35_TitoloPolimero", prediction FROM snap, pred
