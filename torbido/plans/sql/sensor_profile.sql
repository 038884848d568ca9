-- Counts and value statistics per catalogue sensor over current readings.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), s AS (
  SELECT nome_parametro, count(*) AS rows, count(*) FILTER (WHERE valore IS NULL) AS null_values,
    count(*) FILTER (WHERE isnan(valore)) AS nan_values,
    avg(valore) FILTER (WHERE NOT isnan(valore)) AS mean,
    stddev_samp(valore) FILTER (WHERE NOT isnan(valore)) AS stddev,
    min(valore) FILTER (WHERE NOT isnan(valore)) AS min,
    max(valore) FILTER (WHERE NOT isnan(valore)) AS max
  FROM cur GROUP BY nome_parametro
)
SELECT c.nome_parametro, CAST(coalesce(s.rows, 0) AS BIGINT) AS rows, CAST(coalesce(s.null_values, 0) AS BIGINT) AS null_values,
  CAST(coalesce(s.nan_values, 0) AS BIGINT) AS nan_values, s.mean, s.stddev, s.min, s.max
FROM sensor_catalog c LEFT JOIN s USING (nome_parametro)
