-- Current readings outside their catalogue range, or NaN.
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
SELECT r.id, r.id_macchina, r.nome_parametro, r.data_registrazione, r.valore, c.low, c.high
FROM cm r JOIN sensor_catalog c USING (nome_parametro)
WHERE r.valore IS NOT NULL AND (isnan(r.valore) OR r.valore < c.low OR r.valore > c.high)
