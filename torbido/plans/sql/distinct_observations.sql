-- Distinct all-machine wide rows with their multiplicity.
WITH wide AS (
WITH numbered AS (
  SELECT nome_parametro, valore,
    row_number() OVER (PARTITION BY nome_parametro ORDER BY data_registrazione ASC NULLS FIRST, id ASC NULLS FIRST, valore ASC NULLS FIRST, updatedAt ASC NULLS FIRST) AS ordinal
  FROM readings WHERE nome_parametro IN ('PV01_VelocitàTamburo', 'PV02_VelocitàCoclea', 'PV05_PortataFango', 'PV06_PortataPolimero', 'PV16_TorbiditàAcquaChiarita', 'PV35_TitoloPolimero', 'PV03_PressioneMandata', 'PV04_CorrenteDecanter', 'PV07_VibrazioneCuscinetti', 'PV08_TempCuscinettoLatoIngresso', 'PV09_TempCuscinettoLatoUscita', 'PV10_VelocitàDifferenziale', 'PV15_TorbiditàFangoIngresso', 'PV17_UmiditàPanello', 'PV28_PotenzaAttiva', 'PV29_EnergiaCumulata', 'PV31_CorrenteLinea', 'PV32_GpsLatitudine', 'PV33_GpsLongitudine', 'PV34_LivelloVasca', 'PV38_StatoMarcia')
)
SELECT CAST(ordinal AS BIGINT) AS ordinal,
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
FROM numbered GROUP BY ordinal
)
SELECT "PV01_VelocitaTamburo", "PV02_VelocitaCoclea", "PV05_PortataFango", "PV06_PortataPolimero", "PV16_TorbiditaAcquaChiarita", "PV35_TitoloPolimero", "PV03_PressioneMandata", "PV04_CorrenteDecanter", "PV07_VibrazioneCuscinetti", "PV08_TempCuscinettoLatoIngresso", "PV09_TempCuscinettoLatoUscita", "PV10_VelocitaDifferenziale", "PV15_TorbiditaFangoIngresso", "PV17_UmiditaPanello", "PV28_PotenzaAttiva", "PV29_EnergiaCumulata", "PV31_CorrenteLinea", "PV32_GpsLatitudine", "PV33_GpsLongitudine", "PV34_LivelloVasca", "PV38_StatoMarcia", CAST(count(*) AS BIGINT) AS n
FROM wide GROUP BY ALL
