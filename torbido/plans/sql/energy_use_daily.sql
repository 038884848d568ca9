-- Daily energy per machine from positive counter steps of at most 100 kWh.
WITH cur AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, createdAt DESC NULLS LAST,
      valore DESC NULLS LAST, id_macchina DESC NULLS LAST, data_registrazione DESC NULLS LAST,
      nome_parametro DESC NULLS LAST, tipo_dato DESC NULLS LAST) AS rn
    FROM readings WHERE id IS NOT NULL) WHERE rn = 1
), cm AS (
  SELECT id, lower(id_macchina) AS id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato
  FROM cur WHERE id_macchina IS NOT NULL
), e AS (
  SELECT id_macchina, data_registrazione, valore,
    valore - lag(valore) OVER (PARTITION BY id_macchina ORDER BY data_registrazione, id) AS step
  FROM cm WHERE nome_parametro = 'PV29_EnergiaCumulata' AND data_registrazione IS NOT NULL
    AND valore IS NOT NULL AND NOT isnan(valore)
)
SELECT id_macchina, CAST(data_registrazione AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
  coalesce(sum(step) FILTER (WHERE step > 0 AND step <= 100), 0.0) AS energy_kwh
FROM e GROUP BY ALL
