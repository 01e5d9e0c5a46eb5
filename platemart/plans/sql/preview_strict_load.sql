SELECT * FROM $preview_lenient_load WHERE COLUMNS('_id') IS NOT NULL
