-- Running periods: runs of running-state readings equal to 1 with gaps of at most 600 s.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), r AS (
  SELECT id_macchina, data_registrazione,
    lag(data_registrazione) OVER (PARTITION BY id_macchina ORDER BY data_registrazione) AS prev
  FROM cm WHERE nome_parametro = 'PV38_StatoMarcia' AND data_registrazione IS NOT NULL AND valore = 1
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(data_registrazione) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY id_macchina ORDER BY data_registrazione ROWS UNBOUNDED PRECEDING) AS k
  FROM r
)
SELECT id_macchina, min(data_registrazione) AS session_start,
  max(data_registrazione) + INTERVAL 600 SECOND AS session_end, CAST(count(*) AS BIGINT) AS readings
FROM s GROUP BY id_macchina, k
