-- Readings of the five filtered feature sensors and the label, exact names.
SELECT * FROM readings
WHERE nome_parametro IN (SELECT nome_parametro FROM sensor_catalog WHERE filtered_order IS NOT NULL OR is_label)
