-- Ids stored more than once, with row and distinct-version counts.
WITH v AS (
  SELECT id, count(*) AS copies FROM readings WHERE id IS NOT NULL GROUP BY ALL
), d AS (
  SELECT id, id_macchina, valore, data_registrazione, createdAt, updatedAt, nome_parametro, tipo_dato, count(*) AS copies
  FROM readings WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM d GROUP BY id HAVING sum(copies) >= 2
