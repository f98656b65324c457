WITH current_rooms AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
vr AS (
  SELECT id, name FROM current_rooms
  WHERE id BETWEEN -2147483648 AND 2147483647 AND (name IS NULL OR length(rtrim(name, ' ')) <= 10))
SELECT 'rooms' AS table_name, id, 'id' AS column_name FROM current_rooms WHERE id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'rooms', id, 'name' FROM current_rooms WHERE length(rtrim(name, ' ')) > 10
UNION ALL SELECT 'students', id, 'id' FROM current_students WHERE id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'students', id, 'name' FROM current_students WHERE length(rtrim(name, ' ')) > 30
UNION ALL SELECT 'students', id, 'birthday' FROM current_students
  WHERE birthday IS NOT NULL AND NOT (regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') AND try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d') IS NOT NULL)
UNION ALL SELECT 'students', id, 'sex' FROM current_students WHERE upper(trim(sex)) NOT IN ('M', 'F')
UNION ALL SELECT 'students', id, 'room' FROM current_students WHERE room NOT IN (SELECT id FROM vr)
