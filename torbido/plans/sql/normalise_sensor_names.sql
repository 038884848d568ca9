-- Raw sensor-name spellings with their catalogue sensor, ignoring case, edge spaces and accents.
WITH n AS (SELECT nome_parametro AS raw_name, count(*) AS readings FROM readings WHERE nome_parametro IS NOT NULL GROUP BY 1)
SELECT n.raw_name, c.nome_parametro AS canonical, CAST(n.readings AS BIGINT) AS readings
FROM n LEFT JOIN sensor_catalog c
  ON lower(strip_accents(nfc_normalize(trim(n.raw_name)))) = lower(strip_accents(nfc_normalize(c.nome_parametro)))
