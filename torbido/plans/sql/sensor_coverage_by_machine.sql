-- Readings and time span of every machine and catalogue sensor pair.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), m AS (SELECT DISTINCT id_macchina FROM cm),
s AS (
  SELECT id_macchina, nome_parametro, count(*) AS readings, min(data_registrazione) AS first_time, max(data_registrazione) AS last_time
  FROM cm GROUP BY ALL
)
SELECT m.id_macchina, c.nome_parametro, CAST(coalesce(s.readings, 0) AS BIGINT) AS readings, s.first_time, s.last_time
FROM m CROSS JOIN sensor_catalog c LEFT JOIN s ON s.id_macchina = m.id_macchina AND s.nome_parametro = c.nome_parametro
