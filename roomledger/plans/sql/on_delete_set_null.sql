WITH current_rooms AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
gone AS (SELECT DISTINCT r.id FROM current_rooms r JOIN room_changes c ON c.room_id = r.id WHERE lower(trim(c.action)) = 'delete')
SELECT s.id AS student_id, CASE WHEN s.room IN (SELECT id FROM gone) THEN NULL ELSE s.room END AS room,
       (SELECT count(*) FROM gone) AS deleted_rooms
FROM current_students s
