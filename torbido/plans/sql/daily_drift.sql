-- Daily accuracy of the standard linear model, each cycle scored by the version in force at its start.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), r AS (
  SELECT * FROM cm WHERE nome_parametro IN (SELECT nome_parametro FROM sensor_catalog) AND data_registrazione IS NOT NULL
), f AS (
  SELECT *, lag(data_registrazione) OVER (PARTITION BY id_macchina ORDER BY data_registrazione, id) AS prev FROM r
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(data_registrazione) - epoch_us(prev) > 5000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY id_macchina ORDER BY data_registrazione, id ROWS UNBOUNDED PRECEDING) AS k
  FROM f
), cycles AS (
  SELECT id_macchina, min(data_registrazione) AS cycle_start, CAST(count(*) AS BIGINT) AS readings,
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo') AS "PV01_VelocitaTamburo",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea') AS "PV02_VelocitaCoclea",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV05_PortataFango') AS "PV05_PortataFango",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero') AS "PV06_PortataPolimero",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV16_TorbiditàAcquaChiarita') AS "PV16_TorbiditaAcquaChiarita",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero') AS "PV35_TitoloPolimero",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV03_PressioneMandata') AS "PV03_PressioneMandata",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV04_CorrenteDecanter') AS "PV04_CorrenteDecanter",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV07_VibrazioneCuscinetti') AS "PV07_VibrazioneCuscinetti",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV08_TempCuscinettoLatoIngresso') AS "PV08_TempCuscinettoLatoIngresso",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV09_TempCuscinettoLatoUscita') AS "PV09_TempCuscinettoLatoUscita",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV10_VelocitàDifferenziale') AS "PV10_VelocitaDifferenziale",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV15_TorbiditàFangoIngresso') AS "PV15_TorbiditaFangoIngresso",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV17_UmiditàPanello') AS "PV17_UmiditaPanello",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV28_PotenzaAttiva') AS "PV28_PotenzaAttiva",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV29_EnergiaCumulata') AS "PV29_EnergiaCumulata",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV31_CorrenteLinea') AS "PV31_CorrenteLinea",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV32_GpsLatitudine') AS "PV32_GpsLatitudine",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV33_GpsLongitudine') AS "PV33_GpsLongitudine",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV34_LivelloVasca') AS "PV34_LivelloVasca",
  arg_max_null(valore, (data_registrazione, id)) FILTER (WHERE nome_parametro = 'PV38_StatoMarcia') AS "PV38_StatoMarcia"
  FROM s GROUP BY id_macchina, k
), versions AS (
  SELECT DISTINCT ON (trained_at) * FROM model_registry WHERE model_name = 'standard_ridge'
), pick AS (
  SELECT c.id_macchina, c.cycle_start, max(v.trained_at) AS trained_at
  FROM cycles c JOIN versions v ON v.trained_at <= c.cycle_start GROUP BY c.id_macchina, c.cycle_start
), terms AS (
  SELECT trained_at, intercept, unnest(features) AS sensor, unnest(coefficients) AS coef, unnest(means) AS mu, unnest(stds) AS sd
  FROM versions
), long AS (
  SELECT c.id_macchina, c.cycle_start, c."PV16_TorbiditaAcquaChiarita" AS label, v.sensor, v.x
  FROM cycles c, LATERAL (VALUES
    ('PV01_VelocitàTamburo', "PV01_VelocitaTamburo"),
    ('PV02_VelocitàCoclea', "PV02_VelocitaCoclea"),
    ('PV05_PortataFango', "PV05_PortataFango"),
    ('PV06_PortataPolimero', "PV06_PortataPolimero"),
    ('PV16_TorbiditàAcquaChiarita', "PV16_TorbiditaAcquaChiarita"),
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
), scored AS (
  SELECT l.id_macchina, l.cycle_start, p.trained_at, any_value(l.label) AS label,
    CASE WHEN bool_and(t.coef IS NOT NULL) THEN
      any_value(t.intercept) + sum(CASE WHEN t.sd = 0 THEN 0 ELSE t.coef * ((l.x - t.mu) / t.sd) END) END AS prediction,
    bool_and(l.x IS NOT NULL AND NOT isnan(l.x)) AS complete
  FROM long l JOIN pick p USING (id_macchina, cycle_start)
  JOIN terms t ON t.trained_at = p.trained_at AND t.sensor = l.sensor
  GROUP BY l.id_macchina, l.cycle_start, p.trained_at
), ok AS (
  SELECT * FROM scored WHERE complete AND label IS NOT NULL AND NOT isnan(label)
    AND prediction IS NOT NULL AND NOT isnan(prediction)
)
SELECT CAST(cycle_start AT TIME ZONE 'UTC' AS DATE) AS day, trained_at AT TIME ZONE 'UTC' AS trained_at, CAST(count(*) AS BIGINT) AS n,
  sqrt(avg((prediction - label) ^ 2)) AS rmse,
  CASE WHEN var_pop(label) * count(*) > 0 THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM ok GROUP BY ALL
