WITH r AS (
  SELECT id, room, upload_seq,
         row_number() OVER (PARTITION BY id ORDER BY upload_seq) AS n,
         lag(room) OVER (PARTITION BY id ORDER BY upload_seq) AS prev
  FROM student_uploads WHERE id IS NOT NULL),
s AS (SELECT id, room, upload_seq AS valid_from FROM r WHERE n = 1 OR room IS DISTINCT FROM prev)
SELECT id, room, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM s
