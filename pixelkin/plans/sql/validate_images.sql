SELECT image_id, status, CASE WHEN status = 'ok' THEN image.height::BIGINT * image.width END AS pixels
FROM checked_images
