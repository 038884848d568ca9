-- Mean of each vibration reading and up to nine before it, per machine.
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
SELECT id, id_macchina, data_registrazione, valore,
  avg(valore) OVER (PARTITION BY id_macchina ORDER BY data_registrazione, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM cm WHERE nome_parametro = 'PV07_VibrazioneCuscinetti' AND data_registrazione IS NOT NULL
  AND valore IS NOT NULL AND NOT isnan(valore)
