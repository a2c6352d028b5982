SELECT image_id,
       ceil(image.height / 64)::INT AS row_window,
       ceil(image.width / 64)::INT AS col_window,
       (row_window + 2) // 2 AS row_half,
       (col_window + 2) // 2 AS col_half
FROM checked_images WHERE status = 'ok'
