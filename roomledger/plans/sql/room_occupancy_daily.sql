WITH recs AS (SELECT id, room, upload_seq, CAST(timezone('UTC', loaded_at) AS DATE) AS day FROM student_uploads WHERE id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM recs),
held AS (SELECT d.day, r.id, r.room, row_number() OVER (PARTITION BY d.day, r.id ORDER BY r.upload_seq DESC) AS rn
         FROM days d JOIN recs r ON r.day <= d.day)
SELECT room, day, count(*) AS students FROM held WHERE rn = 1 AND room IS NOT NULL GROUP BY room, day
