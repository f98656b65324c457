SELECT file_name, id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS rule, count(*) AS count
FROM student_uploads GROUP BY file_name, id
HAVING id IS NULL OR count(*) > 1
