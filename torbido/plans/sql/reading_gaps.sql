-- Silences over an hour between consecutive distinct times of a machine's sensor.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), t AS (
  SELECT DISTINCT id_macchina, nome_parametro, data_registrazione FROM cm
  WHERE data_registrazione IS NOT NULL AND nome_parametro IN (SELECT nome_parametro FROM sensor_catalog)
), p AS (
  SELECT *, lag(data_registrazione) OVER (PARTITION BY id_macchina, nome_parametro ORDER BY data_registrazione) AS prev FROM t
)
SELECT id_macchina, nome_parametro, prev AS gap_start, data_registrazione AS gap_end,
  (epoch_us(data_registrazione) - epoch_us(prev)) / 1e6 AS gap_s
FROM p WHERE prev IS NOT NULL AND epoch_us(data_registrazione) - epoch_us(prev) > 3600000000
