SELECT upload_seq, sex AS value FROM student_uploads
WHERE sex IS NOT NULL AND upper(sex) NOT IN ('M', 'F')
