WITH events AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_checkins) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1),
current_rooms AS (SELECT id, name, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT s.room, r.name AS room_name, CAST(timezone('UTC', e.checkin_at) AS DATE) AS day,
       count(*) AS events, count(DISTINCT e.student_id) AS students
FROM events e JOIN current_students s ON s.id = e.student_id
LEFT JOIN current_rooms r ON r.id = s.room
GROUP BY ALL
