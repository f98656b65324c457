WITH events AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_checkins) WHERE rn = 1),
current_students AS (SELECT id, birthday, name, room, sex, upload_seq FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM student_uploads WHERE id IS NOT NULL) WHERE rn = 1)
SELECT e.student_id, count(*) AS events, count(DISTINCT e.app) AS apps,
       count(DISTINCT CAST(timezone('UTC', e.checkin_at) AS DATE)) AS active_days,
       min(e.checkin_at) AS first_at, max(e.checkin_at) AS last_at,
       bool_or(s.id IS NOT NULL) AS known
FROM events e LEFT JOIN current_students s ON s.id = e.student_id
WHERE e.student_id IS NOT NULL
GROUP BY e.student_id
