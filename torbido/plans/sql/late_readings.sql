-- Per machine and UTC day: readings, late ones (stored over 300 s after measurement), worst delay.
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
SELECT id_macchina, CAST(data_registrazione AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE epoch_us(createdAt) - epoch_us(data_registrazione) > 300000000) AS BIGINT) AS late,
  max((epoch_us(createdAt) - epoch_us(data_registrazione)) / 1e6) AS max_delay_s
FROM cm WHERE data_registrazione IS NOT NULL AND createdAt IS NOT NULL
GROUP BY ALL
