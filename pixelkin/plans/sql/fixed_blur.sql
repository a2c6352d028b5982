SELECT plane_id, height, width, list(total / 36 ORDER BY place) AS blurred
FROM (SELECT *, sum(level::DOUBLE) OVER (PARTITION BY plane_id ORDER BY place
                                         ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS total
      FROM plane_pixels)
GROUP BY ALL
