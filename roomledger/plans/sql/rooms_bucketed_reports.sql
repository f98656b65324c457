SELECT 'count_stud' AS report, NULL::INT AS rank, room_id, name, num, NULL::DOUBLE AS difference FROM (
WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT r.id AS room_id, r.name, count(s.id) AS num
FROM current_rooms r LEFT JOIN current_students s ON s.room = r.id
GROUP BY r.id, r.name
)
UNION ALL
SELECT 'min_avg' AS report, rank, room_id, name, NULL::BIGINT AS num, NULL::DOUBLE AS difference FROM (
WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
typed AS (SELECT id, room, upload_seq, CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS bday, CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sx FROM current_students),
scored AS (
  SELECT r.id, r.name, avg(year(t.bday) * 10000 + month(t.bday) * 100 + day(t.bday)) AS score
  FROM current_rooms r JOIN typed t ON t.room = r.id
  GROUP BY r.id, r.name)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INT) AS rank, id AS room_id, name
FROM scored ORDER BY score DESC NULLS LAST, id LIMIT 5
)
UNION ALL
SELECT 'max_diff' AS report, rank, room_id, name, NULL::BIGINT AS num, difference FROM (
WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
typed AS (SELECT id, room, upload_seq, CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS bday, CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sx FROM current_students),
spread AS (
  SELECT r.id, r.name, round(CAST(date_diff('day', min(t.bday), max(t.bday)) AS DOUBLE) / 365.25, 4) AS difference
  FROM current_rooms r JOIN typed t ON t.room = r.id
  GROUP BY r.id, r.name)
SELECT CAST(row_number() OVER (ORDER BY difference DESC NULLS LAST, id) AS INT) AS rank, id AS room_id, name, difference
FROM spread ORDER BY difference DESC NULLS LAST, id LIMIT 5
)
UNION ALL
SELECT 'diff_sex_rooms' AS report, NULL::INT AS rank, room_id, name, NULL::BIGINT AS num, NULL::DOUBLE AS difference FROM (
WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
typed AS (SELECT id, room, upload_seq, CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS bday, CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sx FROM current_students)
SELECT r.id AS room_id, r.name
FROM current_rooms r JOIN typed t ON t.room = r.id
GROUP BY r.id, r.name
HAVING count(DISTINCT t.sx) >= 2
)
