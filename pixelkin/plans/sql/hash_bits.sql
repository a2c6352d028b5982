SELECT plane_id,
       list(is_set ORDER BY u DESC, v DESC) AS bits,
       sum(is_set)::INT AS ones,
       lower(hex(string_agg(is_set, '' ORDER BY u DESC, v DESC)::BIT::BLOB)) AS hash
FROM (SELECT *, (coefficient > quantile_disc(coefficient, 0.5) OVER (PARTITION BY plane_id))::INT AS is_set
      FROM coefficients)
GROUP BY plane_id
