WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
counts AS (
  SELECT r.id, count(s.id) AS num
  FROM current_rooms r LEFT JOIN current_students s ON s.room = r.id
  GROUP BY r.id)
SELECT row_number() OVER (ORDER BY num DESC, id) AS pos, id AS room_id, num FROM counts
