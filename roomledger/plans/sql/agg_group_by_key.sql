WITH current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT r.id AS room_id, r.name, min(s.id) AS min_student_id, max(s.id) AS max_student_id
FROM current_rooms r JOIN current_students s ON s.room = r.id
GROUP BY r.id, r.name
