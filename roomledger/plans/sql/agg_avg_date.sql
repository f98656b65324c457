WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
typed AS (SELECT id, room, upload_seq, CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS bday, CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sx FROM current_students)
SELECT r.id AS room_id,
       CAST(avg(year(t.bday) * 10000 + month(t.bday) * 100 + day(t.bday)) AS DOUBLE) AS avg_yyyymmdd,
       CAST(avg(date_diff('day', DATE '1970-01-01', t.bday)) AS DOUBLE) AS avg_days
FROM current_rooms r JOIN typed t ON t.room = r.id
GROUP BY r.id
