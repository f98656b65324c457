SELECT room, count(DISTINCT id) AS students,
       count(DISTINCT nullif(upper(trim(sex)), '')) AS sexes
FROM student_uploads WHERE room IS NOT NULL GROUP BY room
