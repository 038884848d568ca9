-- Per-machine cycles: runs of readings with pauses of at most 5 s.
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
SELECT * FROM cycles
