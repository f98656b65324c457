WITH c AS (
  SELECT upload_seq, id AS id0, birthday AS b0, name, room AS r0, sex AS s0,
         CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN CAST(id AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN try_strptime(substr(trim(birthday), 1, 10), '%Y-%m-%d')::DATE END AS birthday,
         CASE WHEN room BETWEEN -2147483648 AND 2147483647 THEN CAST(room AS INTEGER) END AS room,
         CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex
  FROM student_uploads)
SELECT upload_seq, id, birthday, name, room, sex,
       list_filter([CASE WHEN id0 IS NOT NULL AND id IS NULL THEN 'id' END,
                    CASE WHEN b0 IS NOT NULL AND birthday IS NULL THEN 'birthday' END,
                    CASE WHEN r0 IS NOT NULL AND room IS NULL THEN 'room' END,
                    CASE WHEN s0 IS NOT NULL AND sex IS NULL THEN 'sex' END], lambda x: x IS NOT NULL) AS bad
FROM c
