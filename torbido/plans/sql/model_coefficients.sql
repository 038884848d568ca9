-- Every linear model version's terms, stored and on the raw sensor scale.
WITH v AS (
  SELECT DISTINCT ON (model_name, trained_at) * FROM model_registry WHERE kind = 'linear'
), t AS (
  SELECT model_name, trained_at, scaled, intercept, unnest(features) AS term, unnest(coefficients) AS stored,
    unnest(coalesce(means, list_transform(features, lambda x: NULL::DOUBLE))) AS mu,
    unnest(coalesce(stds, list_transform(features, lambda x: NULL::DOUBLE))) AS sd,
    unnest(range(1, len(features) + 1)) AS position
  FROM v
)
SELECT model_name, trained_at, term, CAST(position AS INTEGER) AS position, stored,
  CASE WHEN NOT scaled THEN stored WHEN sd = 0 THEN 0.0 ELSE stored / sd END AS raw
FROM t
UNION ALL
SELECT model_name, trained_at, 'intercept', 0, any_value(intercept),
  any_value(intercept) - coalesce(sum(CASE WHEN scaled AND sd <> 0 THEN stored * mu / sd END), 0.0)
FROM t GROUP BY model_name, trained_at
