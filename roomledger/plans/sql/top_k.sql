WITH events AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_checkins) WHERE rn = 1),
counts AS (SELECT student_id, count(*) AS events FROM events WHERE student_id IS NOT NULL GROUP BY student_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, student_id) AS INTEGER) AS rank, student_id, events
FROM counts ORDER BY events DESC, student_id LIMIT 5
