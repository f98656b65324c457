SELECT upload_seq, id AS room_id, name AS room_name, CAST(length(name) AS INTEGER) AS name_chars,
       id BETWEEN -2147483648 AND 2147483647 AS in_int_range
FROM room_uploads
