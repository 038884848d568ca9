-- Pearson correlation of every pair of catalogue sensors over cycles.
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
)
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV02_VelocitàCoclea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) > 0 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV02_VelocitaCoclea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea")) * var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV03_PressioneMandata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) > 0 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV03_PressioneMandata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) * var_pop("PV03_PressioneMandata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV04_CorrenteDecanter' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV04_CorrenteDecanter") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) * var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV05_PortataFango' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV05_PortataFango") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) * var_pop("PV05_PortataFango") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV06_PortataPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV06_PortataPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) * var_pop("PV06_PortataPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV17_UmiditaPanello") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV28_PotenzaAttiva") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV29_EnergiaCumulata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV31_CorrenteLinea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV32_GpsLatitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV33_GpsLongitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV34_LivelloVasca") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV35_TitoloPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV01_VelocitàTamburo' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV01_VelocitaTamburo", "PV38_StatoMarcia") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV01_VelocitaTamburo") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV01_VelocitaTamburo" IS NOT NULL AND NOT isnan("PV01_VelocitaTamburo") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV03_PressioneMandata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) > 0 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV03_PressioneMandata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata")) * var_pop("PV03_PressioneMandata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV04_CorrenteDecanter' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV04_CorrenteDecanter") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) * var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV05_PortataFango' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV05_PortataFango") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) * var_pop("PV05_PortataFango") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV06_PortataPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV06_PortataPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) * var_pop("PV06_PortataPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV17_UmiditaPanello") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV28_PotenzaAttiva") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV29_EnergiaCumulata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV31_CorrenteLinea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV32_GpsLatitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV33_GpsLongitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV34_LivelloVasca") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV35_TitoloPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV02_VelocitàCoclea' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV02_VelocitaCoclea", "PV38_StatoMarcia") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV02_VelocitaCoclea") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV02_VelocitaCoclea" IS NOT NULL AND NOT isnan("PV02_VelocitaCoclea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV04_CorrenteDecanter' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV04_CorrenteDecanter") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter")) * var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV05_PortataFango' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV05_PortataFango") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) * var_pop("PV05_PortataFango") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV06_PortataPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV06_PortataPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) * var_pop("PV06_PortataPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV17_UmiditaPanello") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV28_PotenzaAttiva") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV29_EnergiaCumulata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV31_CorrenteLinea") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV32_GpsLatitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV33_GpsLongitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV34_LivelloVasca") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV35_TitoloPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV03_PressioneMandata' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV03_PressioneMandata", "PV38_StatoMarcia") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV03_PressioneMandata") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV03_PressioneMandata" IS NOT NULL AND NOT isnan("PV03_PressioneMandata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV05_PortataFango' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV05_PortataFango") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango")) * var_pop("PV05_PortataFango") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV06_PortataPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV06_PortataPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) * var_pop("PV06_PortataPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV17_UmiditaPanello") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV28_PotenzaAttiva") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV29_EnergiaCumulata") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV31_CorrenteLinea") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV32_GpsLatitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV33_GpsLongitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV34_LivelloVasca") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV35_TitoloPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV04_CorrenteDecanter' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV04_CorrenteDecanter", "PV38_StatoMarcia") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV04_CorrenteDecanter") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV04_CorrenteDecanter" IS NOT NULL AND NOT isnan("PV04_CorrenteDecanter") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV06_PortataPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) > 0
    THEN covar_pop("PV05_PortataFango", "PV06_PortataPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero")) * var_pop("PV06_PortataPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV05_PortataFango", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV05_PortataFango", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV05_PortataFango", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV05_PortataFango", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV05_PortataFango", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV05_PortataFango", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV05_PortataFango", "PV17_UmiditaPanello") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV05_PortataFango", "PV28_PotenzaAttiva") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV05_PortataFango", "PV29_EnergiaCumulata") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV05_PortataFango", "PV31_CorrenteLinea") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV05_PortataFango", "PV32_GpsLatitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV05_PortataFango", "PV33_GpsLongitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV05_PortataFango", "PV34_LivelloVasca") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV05_PortataFango", "PV35_TitoloPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV05_PortataFango' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV05_PortataFango", "PV38_StatoMarcia") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV05_PortataFango") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV05_PortataFango" IS NOT NULL AND NOT isnan("PV05_PortataFango") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV07_VibrazioneCuscinetti' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV07_VibrazioneCuscinetti") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti")) * var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV17_UmiditaPanello") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV28_PotenzaAttiva") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV29_EnergiaCumulata") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV31_CorrenteLinea") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV32_GpsLatitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV33_GpsLongitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV34_LivelloVasca") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV35_TitoloPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV06_PortataPolimero' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV06_PortataPolimero", "PV38_StatoMarcia") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV06_PortataPolimero") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV06_PortataPolimero" IS NOT NULL AND NOT isnan("PV06_PortataPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV08_TempCuscinettoLatoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso")) * var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV17_UmiditaPanello") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV28_PotenzaAttiva") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV29_EnergiaCumulata") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV31_CorrenteLinea") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV32_GpsLatitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV33_GpsLongitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV34_LivelloVasca") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV35_TitoloPolimero") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV07_VibrazioneCuscinetti' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV07_VibrazioneCuscinetti", "PV38_StatoMarcia") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV07_VibrazioneCuscinetti") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV07_VibrazioneCuscinetti" IS NOT NULL AND NOT isnan("PV07_VibrazioneCuscinetti") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV09_TempCuscinettoLatoUscita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita")) * var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV17_UmiditaPanello") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV28_PotenzaAttiva") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV29_EnergiaCumulata") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV31_CorrenteLinea") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV32_GpsLatitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV33_GpsLongitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV34_LivelloVasca") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV35_TitoloPolimero") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV08_TempCuscinettoLatoIngresso' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV08_TempCuscinettoLatoIngresso", "PV38_StatoMarcia") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV08_TempCuscinettoLatoIngresso") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV08_TempCuscinettoLatoIngresso" IS NOT NULL AND NOT isnan("PV08_TempCuscinettoLatoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV10_VelocitàDifferenziale' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV10_VelocitaDifferenziale") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale")) * var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV17_UmiditaPanello") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV28_PotenzaAttiva") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV29_EnergiaCumulata") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV31_CorrenteLinea") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV32_GpsLatitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV33_GpsLongitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV34_LivelloVasca") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV35_TitoloPolimero") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV09_TempCuscinettoLatoUscita' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV09_TempCuscinettoLatoUscita", "PV38_StatoMarcia") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV09_TempCuscinettoLatoUscita") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV09_TempCuscinettoLatoUscita" IS NOT NULL AND NOT isnan("PV09_TempCuscinettoLatoUscita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV15_TorbiditàFangoIngresso' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso")) * var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV17_UmiditaPanello") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV28_PotenzaAttiva") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV29_EnergiaCumulata") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV31_CorrenteLinea") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV32_GpsLatitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV33_GpsLongitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV34_LivelloVasca") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV35_TitoloPolimero") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV10_VelocitàDifferenziale' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV10_VelocitaDifferenziale", "PV38_StatoMarcia") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV10_VelocitaDifferenziale") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV10_VelocitaDifferenziale" IS NOT NULL AND NOT isnan("PV10_VelocitaDifferenziale") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV16_TorbiditàAcquaChiarita' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita")) * var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV17_UmiditaPanello") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV28_PotenzaAttiva") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV29_EnergiaCumulata") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV31_CorrenteLinea") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV32_GpsLatitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV33_GpsLongitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV34_LivelloVasca") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV35_TitoloPolimero") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV15_TorbiditàFangoIngresso' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV15_TorbiditaFangoIngresso", "PV38_StatoMarcia") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV15_TorbiditaFangoIngresso") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV15_TorbiditaFangoIngresso" IS NOT NULL AND NOT isnan("PV15_TorbiditaFangoIngresso") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV17_UmiditàPanello' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV17_UmiditaPanello") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello")) * var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV28_PotenzaAttiva") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV29_EnergiaCumulata") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV31_CorrenteLinea") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV32_GpsLatitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV33_GpsLongitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV34_LivelloVasca") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV35_TitoloPolimero") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV16_TorbiditàAcquaChiarita' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV16_TorbiditaAcquaChiarita", "PV38_StatoMarcia") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV16_TorbiditaAcquaChiarita") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV16_TorbiditaAcquaChiarita" IS NOT NULL AND NOT isnan("PV16_TorbiditaAcquaChiarita") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV28_PotenzaAttiva' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV28_PotenzaAttiva") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva")) * var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV29_EnergiaCumulata") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV31_CorrenteLinea") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV32_GpsLatitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV33_GpsLongitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV34_LivelloVasca") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV35_TitoloPolimero") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV17_UmiditàPanello' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV17_UmiditaPanello", "PV38_StatoMarcia") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV17_UmiditaPanello") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV17_UmiditaPanello" IS NOT NULL AND NOT isnan("PV17_UmiditaPanello") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV29_EnergiaCumulata' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV29_EnergiaCumulata") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata")) * var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV31_CorrenteLinea") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV32_GpsLatitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV33_GpsLongitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV34_LivelloVasca") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV35_TitoloPolimero") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV28_PotenzaAttiva' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV28_PotenzaAttiva", "PV38_StatoMarcia") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV28_PotenzaAttiva") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV28_PotenzaAttiva" IS NOT NULL AND NOT isnan("PV28_PotenzaAttiva") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV31_CorrenteLinea' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV31_CorrenteLinea") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea")) * var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV32_GpsLatitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV33_GpsLongitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV34_LivelloVasca") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV35_TitoloPolimero") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV29_EnergiaCumulata' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV29_EnergiaCumulata", "PV38_StatoMarcia") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV29_EnergiaCumulata") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV29_EnergiaCumulata" IS NOT NULL AND NOT isnan("PV29_EnergiaCumulata") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV31_CorrenteLinea' AS sensor_a, 'PV32_GpsLatitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) >= 2 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) > 0
    THEN covar_pop("PV31_CorrenteLinea", "PV32_GpsLatitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) / sqrt(var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine")) * var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV31_CorrenteLinea' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV31_CorrenteLinea", "PV33_GpsLongitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV31_CorrenteLinea' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV31_CorrenteLinea", "PV34_LivelloVasca") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV31_CorrenteLinea' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV31_CorrenteLinea", "PV35_TitoloPolimero") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV31_CorrenteLinea' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV31_CorrenteLinea", "PV38_StatoMarcia") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV31_CorrenteLinea") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV31_CorrenteLinea" IS NOT NULL AND NOT isnan("PV31_CorrenteLinea") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV32_GpsLatitudine' AS sensor_a, 'PV33_GpsLongitudine' AS sensor_b, CAST(count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) >= 2 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) > 0
    THEN covar_pop("PV32_GpsLatitudine", "PV33_GpsLongitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) / sqrt(var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine")) * var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV32_GpsLatitudine' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV32_GpsLatitudine", "PV34_LivelloVasca") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV32_GpsLatitudine' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV32_GpsLatitudine", "PV35_TitoloPolimero") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV32_GpsLatitudine' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV32_GpsLatitudine", "PV38_StatoMarcia") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV32_GpsLatitudine") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV32_GpsLatitudine" IS NOT NULL AND NOT isnan("PV32_GpsLatitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV33_GpsLongitudine' AS sensor_a, 'PV34_LivelloVasca' AS sensor_b, CAST(count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) >= 2 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) > 0
    THEN covar_pop("PV33_GpsLongitudine", "PV34_LivelloVasca") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) / sqrt(var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca")) * var_pop("PV34_LivelloVasca") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV33_GpsLongitudine' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV33_GpsLongitudine", "PV35_TitoloPolimero") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV33_GpsLongitudine' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV33_GpsLongitudine", "PV38_StatoMarcia") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV33_GpsLongitudine") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV33_GpsLongitudine" IS NOT NULL AND NOT isnan("PV33_GpsLongitudine") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV34_LivelloVasca' AS sensor_a, 'PV35_TitoloPolimero' AS sensor_b, CAST(count(*) FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) >= 2 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) > 0
    THEN covar_pop("PV34_LivelloVasca", "PV35_TitoloPolimero") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) / sqrt(var_pop("PV34_LivelloVasca") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero")) * var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV34_LivelloVasca' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV34_LivelloVasca") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV34_LivelloVasca", "PV38_StatoMarcia") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV34_LivelloVasca") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV34_LivelloVasca" IS NOT NULL AND NOT isnan("PV34_LivelloVasca") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
UNION ALL
SELECT 'PV35_TitoloPolimero' AS sensor_a, 'PV38_StatoMarcia' AS sensor_b, CAST(count(*) FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) AS BIGINT) AS n,
  CASE WHEN count(*) FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) >= 2 AND var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0 AND var_pop("PV38_StatoMarcia") FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) > 0
    THEN covar_pop("PV35_TitoloPolimero", "PV38_StatoMarcia") FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) / sqrt(var_pop("PV35_TitoloPolimero") FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia")) * var_pop("PV38_StatoMarcia") FILTER (WHERE "PV35_TitoloPolimero" IS NOT NULL AND NOT isnan("PV35_TitoloPolimero") AND "PV38_StatoMarcia" IS NOT NULL AND NOT isnan("PV38_StatoMarcia"))) END AS r
FROM cycles
