SELECT record_id, deliveries, status, CASE WHEN status = 'ok' THEN hash END AS hash FROM checked_records
