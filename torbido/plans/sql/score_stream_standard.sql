-- The standard linear model on the frozen first-value snapshot.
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
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo' AND valore IS NOT NULL) AS "PV01_VelocitaTamburo",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea' AND valore IS NOT NULL) AS "PV02_VelocitaCoclea",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV05_PortataFango' AND valore IS NOT NULL) AS "PV05_PortataFango",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero' AND valore IS NOT NULL) AS "PV06_PortataPolimero",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero' AND valore IS NOT NULL) AS "PV35_TitoloPolimero",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV03_PressioneMandata' AND valore IS NOT NULL) AS "PV03_PressioneMandata",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV04_CorrenteDecanter' AND valore IS NOT NULL) AS "PV04_CorrenteDecanter",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV07_VibrazioneCuscinetti' AND valore IS NOT NULL) AS "PV07_VibrazioneCuscinetti",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV08_TempCuscinettoLatoIngresso' AND valore IS NOT NULL) AS "PV08_TempCuscinettoLatoIngresso",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV09_TempCuscinettoLatoUscita' AND valore IS NOT NULL) AS "PV09_TempCuscinettoLatoUscita",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV10_VelocitàDifferenziale' AND valore IS NOT NULL) AS "PV10_VelocitaDifferenziale",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV15_TorbiditàFangoIngresso' AND valore IS NOT NULL) AS "PV15_TorbiditaFangoIngresso",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV17_UmiditàPanello' AND valore IS NOT NULL) AS "PV17_UmiditaPanello",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV28_PotenzaAttiva' AND valore IS NOT NULL) AS "PV28_PotenzaAttiva",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV29_EnergiaCumulata' AND valore IS NOT NULL) AS "PV29_EnergiaCumulata",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV31_CorrenteLinea' AND valore IS NOT NULL) AS "PV31_CorrenteLinea",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV32_GpsLatitudine' AND valore IS NOT NULL) AS "PV32_GpsLatitudine",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV33_GpsLongitudine' AND valore IS NOT NULL) AS "PV33_GpsLongitudine",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV34_LivelloVasca' AND valore IS NOT NULL) AS "PV34_LivelloVasca",
  arg_min(valore, (arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV38_StatoMarcia' AND valore IS NOT NULL) AS "PV38_StatoMarcia"
  FROM d
), model AS (
  SELECT * FROM model_registry WHERE model_name = 'standard_ridge' ORDER BY trained_at DESC LIMIT 1
), terms AS (
  SELECT unnest(features) AS sensor, unnest(coefficients) AS coef, unnest(means) AS mu, unnest(stds) AS sd FROM model
), long AS (
  SELECT v.sensor, v.x FROM snap, LATERAL (VALUES
    ('PV01_VelocitàTamburo', "PV01_VelocitaTamburo"),
    ('PV02_VelocitàCoclea', "PV02_VelocitaCoclea"),
    ('PV05_PortataFango', "PV05_PortataFango"),
    ('PV06_PortataPolimero', "PV06_PortataPolimero"),
    ('PV35_TitoloPolimero', "PV35_TitoloPolimero"),
    ('PV03_PressioneMandata', "PV03_PressioneMandata"),
    ('PV04_CorrenteDecanter', "PV04_CorrenteDecanter"),
    ('PV07_VibrazioneCuscinetti', "PV07_VibrazioneCuscinetti"),
    ('PV08_TempCuscinettoLatoIngresso', "PV08_TempCuscinettoLatoIngresso"),
    ('PV09_TempCuscinettoLatoUscita', "PV09_TempCuscinettoLatoUscita"),
    ('PV10_VelocitàDifferenziale', "PV10_VelocitaDifferenziale"),
    ('PV15_TorbiditàFangoIngresso', "PV15_TorbiditaFangoIngresso"),
    ('PV17_UmiditàPanello', "PV17_UmiditaPanello"),
    ('PV28_PotenzaAttiva', "PV28_PotenzaAttiva"),
    ('PV29_EnergiaCumulata', "PV29_EnergiaCumulata"),
    ('PV31_CorrenteLinea', "PV31_CorrenteLinea"),
    ('PV32_GpsLatitudine', "PV32_GpsLatitudine"),
    ('PV33_GpsLongitudine', "PV33_GpsLongitudine"),
    ('PV34_LivelloVasca', "PV34_LivelloVasca"),
    ('PV38_StatoMarcia', "PV38_StatoMarcia")
  ) AS v(sensor, x)
), pred AS (
  SELECT CASE WHEN bool_and(l.x IS NOT NULL AND NOT isnan(l.x))
    THEN (SELECT intercept FROM model) + sum(CASE WHEN t.sd = 0 THEN 0 ELSE t.coef * ((l.x - t.mu) / t.sd) END)
    ELSE CAST('NaN' AS DOUBLE) END AS prediction
  FROM long l JOIN terms t ON l.sensor = t.sensor
)
SELECT "PV01_VelocitaTamburo", "PV02_VelocitaCoclea", "PV05_PortataFango", "PV06_PortataPolimero", "PV35_TitoloPolimero", "PV03_PressioneMandata", "PV04_CorrenteDecanter", "PV07_VibrazioneCuscinetti", "PV08_TempCuscinettoLatoIngresso", "PV09_TempCuscinettoLatoUscita", "PV10_VelocitaDifferenziale", "PV15_TorbiditaFangoIngresso", "PV17_UmiditaPanello", "PV28_PotenzaAttiva", "PV29_EnergiaCumulata", "PV31_CorrenteLinea", "PV32_GpsLatitudine", "PV33_GpsLongitudine", "PV34_LivelloVasca", "PV38_StatoMarcia", prediction FROM snap, pred
