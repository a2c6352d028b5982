SELECT plane_id, profile, list(level ORDER BY i, j) AS grid FROM grid_cells GROUP BY ALL
