SELECT id, count(DISTINCT coalesce(CAST(room AS VARCHAR), '<null>')) AS rooms, count(*) AS records
FROM student_uploads WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT coalesce(CAST(room AS VARCHAR), '<null>')) > 1
