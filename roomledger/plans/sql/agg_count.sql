SELECT room, count(id) AS n_ids, count(*) AS n_rows FROM student_uploads GROUP BY room
