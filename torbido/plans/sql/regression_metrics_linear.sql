-- RMSE and R² of the current filtered linear model on per-machine wide rows.
WITH scored AS (
WITH wide AS (
WITH numbered AS (
  SELECT id_macchina, nome_parametro, valore,
    row_number() OVER (PARTITION BY id_macchina, nome_parametro ORDER BY data_registrazione ASC NULLS FIRST, id ASC NULLS FIRST, valore ASC NULLS FIRST, updatedAt ASC NULLS FIRST) AS ordinal
  FROM readings WHERE nome_parametro IN ('PV01_VelocitàTamburo', 'PV02_VelocitàCoclea', 'PV05_PortataFango', 'PV06_PortataPolimero', 'PV16_TorbiditàAcquaChiarita', 'PV35_TitoloPolimero', 'PV03_PressioneMandata', 'PV04_CorrenteDecanter', 'PV07_VibrazioneCuscinetti', 'PV08_TempCuscinettoLatoIngresso', 'PV09_TempCuscinettoLatoUscita', 'PV10_VelocitàDifferenziale', 'PV15_TorbiditàFangoIngresso', 'PV17_UmiditàPanello', 'PV28_PotenzaAttiva', 'PV29_EnergiaCumulata', 'PV31_CorrenteLinea', 'PV32_GpsLatitudine', 'PV33_GpsLongitudine', 'PV34_LivelloVasca', 'PV38_StatoMarcia')
)
SELECT id_macchina, CAST(ordinal AS BIGINT) AS ordinal,
  max(valore) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo') AS "PV01_VelocitaTamburo",
  max(valore) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea') AS "PV02_VelocitaCoclea",
  max(valore) FILTER (WHERE nome_parametro = 'PV05_PortataFango') AS "PV05_PortataFango",
  max(valore) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero') AS "PV06_PortataPolimero",
  max(valore) FILTER (WHERE nome_parametro = 'PV16_TorbiditàAcquaChiarita') AS "PV16_TorbiditaAcquaChiarita",
  max(valore) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero') AS "PV35_TitoloPolimero",
  max(valore) FILTER (WHERE nome_parametro = 'PV03_PressioneMandata') AS "PV03_PressioneMandata",
  max(valore) FILTER (WHERE nome_parametro = 'PV04_CorrenteDecanter') AS "PV04_CorrenteDecanter",
  max(valore) FILTER (WHERE nome_parametro = 'PV07_VibrazioneCuscinetti') AS "PV07_VibrazioneCuscinetti",
  max(valore) FILTER (WHERE nome_parametro = 'PV08_TempCuscinettoLatoIngresso') AS "PV08_TempCuscinettoLatoIngresso",
  max(valore) FILTER (WHERE nome_parametro = 'PV09_TempCuscinettoLatoUscita') AS "PV09_TempCuscinettoLatoUscita",
  max(valore) FILTER (WHERE nome_parametro = 'PV10_VelocitàDifferenziale') AS "PV10_VelocitaDifferenziale",
  max(valore) FILTER (WHERE nome_parametro = 'PV15_TorbiditàFangoIngresso') AS "PV15_TorbiditaFangoIngresso",
  max(valore) FILTER (WHERE nome_parametro = 'PV17_UmiditàPanello') AS "PV17_UmiditaPanello",
  max(valore) FILTER (WHERE nome_parametro = 'PV28_PotenzaAttiva') AS "PV28_PotenzaAttiva",
  max(valore) FILTER (WHERE nome_parametro = 'PV29_EnergiaCumulata') AS "PV29_EnergiaCumulata",
  max(valore) FILTER (WHERE nome_parametro = 'PV31_CorrenteLinea') AS "PV31_CorrenteLinea",
  max(valore) FILTER (WHERE nome_parametro = 'PV32_GpsLatitudine') AS "PV32_GpsLatitudine",
  max(valore) FILTER (WHERE nome_parametro = 'PV33_GpsLongitudine') AS "PV33_GpsLongitudine",
  max(valore) FILTER (WHERE nome_parametro = 'PV34_LivelloVasca') AS "PV34_LivelloVasca",
  max(valore) FILTER (WHERE nome_parametro = 'PV38_StatoMarcia') AS "PV38_StatoMarcia"
FROM numbered GROUP BY id_macchina, ordinal
), model AS (
  SELECT * FROM model_registry WHERE model_name = 'filtered_ridge' ORDER BY trained_at DESC LIMIT 1
), terms AS (
  SELECT unnest(features) AS sensor, unnest(coefficients) AS coef, unnest(means) AS mu, unnest(stds) AS sd FROM model
), long AS (
  SELECT w.id_macchina, w.ordinal, w."PV16_TorbiditaAcquaChiarita" AS label, v.sensor, v.x FROM wide w, LATERAL (VALUES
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
)
SELECT l.id_macchina, l.ordinal, any_value(l.label) AS label,
  CASE WHEN bool_and(l.x IS NOT NULL AND NOT isnan(l.x))
    THEN (SELECT intercept FROM model) + sum(CASE WHEN t.sd = 0 THEN 0 ELSE t.coef * ((l.x - t.mu) / t.sd) END)
    ELSE CAST('NaN' AS DOUBLE) END AS prediction
FROM long l JOIN terms t ON l.sensor = t.sensor
GROUP BY l.id_macchina, l.ordinal
), ok AS (
  SELECT * FROM scored WHERE label IS NOT NULL AND NOT isnan(label) AND prediction IS NOT NULL AND NOT isnan(prediction)
)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  CASE WHEN var_pop(label) * count(*) > 0 THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM ok
