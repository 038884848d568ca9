-- Position of each reading in its sensor's time-ordered series.
SELECT id, nome_parametro, data_registrazione, valore,
  CAST(row_number() OVER (PARTITION BY nome_parametro ORDER BY data_registrazione ASC NULLS FIRST, id ASC NULLS FIRST, valore ASC NULLS FIRST, updatedAt ASC NULLS FIRST) AS BIGINT) AS ordinal
FROM readings WHERE nome_parametro IS NOT NULL
