-- Per machine, each catalogue sensor's value with the earliest measurement time.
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
)
SELECT id_macchina,
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV01_VelocitàTamburo' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV01_VelocitaTamburo",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV02_VelocitàCoclea' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV02_VelocitaCoclea",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV05_PortataFango' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV05_PortataFango",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV06_PortataPolimero' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV06_PortataPolimero",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV16_TorbiditàAcquaChiarita' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV16_TorbiditaAcquaChiarita",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV35_TitoloPolimero' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV35_TitoloPolimero",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV03_PressioneMandata' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV03_PressioneMandata",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV04_CorrenteDecanter' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV04_CorrenteDecanter",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV07_VibrazioneCuscinetti' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV07_VibrazioneCuscinetti",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV08_TempCuscinettoLatoIngresso' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV08_TempCuscinettoLatoIngresso",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV09_TempCuscinettoLatoUscita' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV09_TempCuscinettoLatoUscita",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV10_VelocitàDifferenziale' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV10_VelocitaDifferenziale",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV15_TorbiditàFangoIngresso' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV15_TorbiditaFangoIngresso",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV17_UmiditàPanello' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV17_UmiditaPanello",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV28_PotenzaAttiva' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV28_PotenzaAttiva",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV29_EnergiaCumulata' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV29_EnergiaCumulata",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV31_CorrenteLinea' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV31_CorrenteLinea",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV32_GpsLatitudine' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV32_GpsLatitudine",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV33_GpsLongitudine' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV33_GpsLongitudine",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV34_LivelloVasca' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV34_LivelloVasca",
  arg_min(valore, (data_registrazione, arrival, "partition", "offset")) FILTER (WHERE nome_parametro = 'PV38_StatoMarcia' AND valore IS NOT NULL AND data_registrazione IS NOT NULL) AS "PV38_StatoMarcia"
FROM d WHERE id_macchina IS NOT NULL GROUP BY id_macchina
