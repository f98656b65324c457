WITH current_rooms AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
vr AS (
  SELECT id, name FROM current_rooms
  WHERE id BETWEEN -2147483648 AND 2147483647 AND (name IS NULL OR length(rtrim(name, ' ')) <= 10)),
ts AS (
  SELECT id, name, room, birthday, sex,
         CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS bday,
         CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sx
  FROM current_students),
vs AS (
  SELECT id, room, bday, sx FROM ts
  WHERE id BETWEEN -2147483648 AND 2147483647
    AND (name IS NULL OR length(rtrim(name, ' ')) <= 30)
    AND (birthday IS NULL OR bday IS NOT NULL)
    AND (sex IS NULL OR sx IS NOT NULL)
    AND (room IS NULL OR room IN (SELECT id FROM vr))),
counts AS (
  SELECT r.id AS room_id, r.name, count(s.id) AS num FROM vr r LEFT JOIN vs s ON s.room = r.id GROUP BY r.id, r.name),
scored AS (
  SELECT r.id, r.name, avg(year(s.bday) * 10000 + month(s.bday) * 100 + day(s.bday)) AS score,
         round(CAST(date_diff('day', min(s.bday), max(s.bday)) AS DOUBLE) / 365.25, 4) AS difference,
         count(DISTINCT s.sx) AS sexes
  FROM vr r JOIN vs s ON s.room = r.id GROUP BY r.id, r.name)
SELECT 'count_stud' AS report, NULL::INT AS rank, room_id, name, num, NULL::DOUBLE AS difference FROM counts
UNION ALL
SELECT 'min_avg', CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INT), id, name, NULL, NULL
FROM (SELECT * FROM scored ORDER BY score DESC NULLS LAST, id LIMIT 5)
UNION ALL
SELECT 'max_diff', CAST(row_number() OVER (ORDER BY difference DESC NULLS LAST, id) AS INT), id, name, NULL, difference
FROM (SELECT * FROM scored ORDER BY difference DESC NULLS LAST, id LIMIT 5)
UNION ALL
SELECT 'diff_sex_rooms', NULL, id, name, NULL, NULL FROM scored WHERE sexes >= 2
