-- Per machine, sensor and UTC hour: rows and statistics of valid values.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
)
SELECT id_macchina, nome_parametro, date_trunc('hour', data_registrazione AT TIME ZONE 'UTC') AS hour,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(valore) FILTER (WHERE NOT isnan(valore)) AS BIGINT) AS n,
  avg(valore) FILTER (WHERE NOT isnan(valore)) AS mean,
  min(valore) FILTER (WHERE NOT isnan(valore)) AS min,
  max(valore) FILTER (WHERE NOT isnan(valore)) AS max
FROM cm WHERE data_registrazione IS NOT NULL AND nome_parametro IN (SELECT nome_parametro FROM sensor_catalog)
GROUP BY ALL
