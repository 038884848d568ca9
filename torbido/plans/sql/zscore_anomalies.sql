-- Readings more than four population deviations from their machine's and sensor's mean.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), v AS (
  SELECT * FROM cm WHERE nome_parametro IN (SELECT nome_parametro FROM sensor_catalog)
    AND valore IS NOT NULL AND NOT isnan(valore)
), s AS (
  SELECT id_macchina, nome_parametro, avg(valore) AS mu, stddev_pop(valore) AS sd FROM v GROUP BY ALL
)
SELECT v.id, v.id_macchina, v.nome_parametro, v.data_registrazione, v.valore, (v.valore - s.mu) / s.sd AS z
FROM v JOIN s USING (id_macchina, nome_parametro)
WHERE s.sd > 0 AND abs((v.valore - s.mu) / s.sd) > 4
