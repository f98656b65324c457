SELECT file_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM room_uploads GROUP BY file_name
