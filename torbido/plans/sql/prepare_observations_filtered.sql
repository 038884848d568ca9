-- Repeated positional wide rows over the filtered features and the label.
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
)
SELECT "PV02_VelocitaCoclea", "PV01_VelocitaTamburo", "PV06_PortataPolimero", "PV05_PortataFango", "PV35_TitoloPolimero", "PV16_TorbiditaAcquaChiarita", CAST(count(*) AS BIGINT) AS n
FROM wide GROUP BY ALL HAVING count(*) > 1
