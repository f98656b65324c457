WITH events AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_checkins) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT e.app, CASE WHEN e.student_id IS NULL THEN 'null_student' ELSE 'unknown_student' END AS reason,
       count(*) AS events, count(DISTINCT e.student_id) AS students
FROM events e LEFT JOIN current_students s ON s.id = e.student_id
WHERE s.id IS NULL
GROUP BY ALL
