WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT s.id AS student_id, s.room FROM current_students s
WHERE s.room IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_rooms r WHERE r.id = s.room)
