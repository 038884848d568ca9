-- Readings with at least one non-empty field (NaN valore counts as empty).
SELECT * FROM readings
WHERE NOT (id IS NULL AND id_macchina IS NULL AND (valore IS NULL OR isnan(valore))
  AND data_registrazione IS NULL AND createdAt IS NULL AND updatedAt IS NULL
  AND nome_parametro IS NULL AND tipo_dato IS NULL)
