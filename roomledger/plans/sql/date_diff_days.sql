SELECT upload_seq, CAST(date_diff('day', CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days
FROM student_uploads
