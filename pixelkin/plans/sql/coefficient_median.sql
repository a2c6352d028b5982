SELECT plane_id,
       ordered[128] AS lower_median,
       (ordered[128] + ordered[129]) / 2 AS mean_median,
       len([c FOR c IN ordered IF c > ordered[128]])::INT AS above_count
FROM (SELECT plane_id, list(coefficient ORDER BY coefficient) AS ordered FROM coefficients GROUP BY plane_id)
