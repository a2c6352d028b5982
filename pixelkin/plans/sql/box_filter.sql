WITH windows AS (
    SELECT plane_id, height, width, place AS centre, place // width AS y, place % width AS x,
           ((height + 63) // 64 + 2) // 2 AS half_y, ((width + 63) // 64 + 2) // 2 AS half_x
    FROM plane_pixels
),
window_rows AS (
    SELECT *, unnest(range(greatest(y - half_y, 0), least(y + half_y, height))) AS tap_y FROM windows
),
taps AS (
    SELECT plane_id, centre, tap_y * width + unnest(range(greatest(x - half_x, 0), least(x + half_x, width))) AS place
    FROM window_rows
)
SELECT plane_id, height, width, list(mean ORDER BY centre) AS blurred
FROM (SELECT plane_id, height, width, centre, avg(level::DOUBLE) AS mean
      FROM taps JOIN plane_pixels USING (plane_id, place) GROUP BY ALL)
GROUP BY ALL
