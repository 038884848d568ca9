-- Statistics of each column of the filtered repeated observations.
WITH wide AS (
WITH numbered AS (
  SELECT nome_parametro, valore,
    row_number() OVER (PARTITION BY nome_parametro ORDER BY data_registrazione ASC NULLS FIRST, id ASC NULLS FIRST, valore ASC NULLS FIRST, updatedAt ASC NULLS FIRST) AS ordinal
  FROM readings WHERE nome_parametro IN ('PV02_VelocitàCoclea', 'PV01_VelocitàTamburo', 'PV06_PortataPolimero', 'PV05_PortataFango', 'PV35_TitoloPolimero', 'PV16_TorbiditàAcquaChiarita') AND NOT (id IS NULL AND id_macchina IS NULL AND (valore IS NULL OR isnan(valore)) AND data_registrazione IS NULL AND createdAt IS NULL AND updatedAt IS NULL AND tipo_dato IS NULL)
)
SELECT CAST(ordinal AS BIGINT) AS ordinal,
  max(valore) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea') AS "PV02_VelocitaCoclea",
  max(valore) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo') AS "PV01_VelocitaTamburo",
  max(valore) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero') AS "PV06_PortataPolimero",
  max(valore) FILTER (WHERE nome_parametro = 'PV05_PortataFango') AS "PV05_PortataFango",
  max(valore) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero') AS "PV35_TitoloPolimero",
  max(valore) FILTER (WHERE nome_parametro = 'PV16_TorbiditàAcquaChiarita') AS "PV16_TorbiditaAcquaChiarita"
FROM numbered GROUP BY ordinal
), obs AS (
SELECT "PV02_VelocitaCoclea", "PV01_VelocitaTamburo", "PV06_PortataPolimero", "PV05_PortataFango", "PV35_TitoloPolimero", "PV16_TorbiditaAcquaChiarita", CAST(count(*) AS DOUBLE) AS n
FROM wide GROUP BY ALL HAVING count(*) > 1
)
SELECT 'PV02_VelocitaCoclea' AS column_name, CAST(count("PV02_VelocitaCoclea") AS BIGINT) AS non_null, avg("PV02_VelocitaCoclea") AS mean,
  stddev_samp("PV02_VelocitaCoclea") AS stddev, min("PV02_VelocitaCoclea") AS min, max("PV02_VelocitaCoclea") AS max FROM obs
UNION ALL
SELECT 'PV01_VelocitaTamburo' AS column_name, CAST(count("PV01_VelocitaTamburo") AS BIGINT) AS non_null, avg("PV01_VelocitaTamburo") AS mean,
  stddev_samp("PV01_VelocitaTamburo") AS stddev, min("PV01_VelocitaTamburo") AS min, max("PV01_VelocitaTamburo") AS max FROM obs
UNION ALL
SELECT 'PV06_PortataPolimero' AS column_name, CAST(count("PV06_PortataPolimero") AS BIGINT) AS non_null, avg("PV06_PortataPolimero") AS mean,
  stddev_samp("PV06_PortataPolimero") AS stddev, min("PV06_PortataPolimero") AS min, max("PV06_PortataPolimero") AS max FROM obs
UNION ALL
SELECT 'PV05_PortataFango' AS column_name, CAST(count("PV05_PortataFango") AS BIGINT) AS non_null, avg("PV05_PortataFango") AS mean,
  stddev_samp("PV05_PortataFango") AS stddev, min("PV05_PortataFango") AS min, max("PV05_PortataFango") AS max FROM obs
UNION ALL
SELECT 'PV35_TitoloPolimero' AS column_name, CAST(count("PV35_TitoloPolimero") AS BIGINT) AS non_null, avg("PV35_TitoloPolimero") AS mean,
  stddev_samp("PV35_TitoloPolimero") AS stddev, min("PV35_TitoloPolimero") AS min, max("PV35_TitoloPolimero") AS max FROM obs
UNION ALL
SELECT 'PV16_TorbiditaAcquaChiarita' AS column_name, CAST(count("PV16_TorbiditaAcquaChiarita") AS BIGINT) AS non_null, avg("PV16_TorbiditaAcquaChiarita") AS mean,
  stddev_samp("PV16_TorbiditaAcquaChiarita") AS stddev, min("PV16_TorbiditaAcquaChiarita") AS min, max("PV16_TorbiditaAcquaChiarita") AS max FROM obs
UNION ALL
SELECT 'n' AS column_name, CAST(count("n") AS BIGINT) AS non_null, avg("n") AS mean,
  stddev_samp("n") AS stddev, min("n") AS min, max("n") AS max FROM obs
