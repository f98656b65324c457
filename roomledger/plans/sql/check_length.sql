SELECT 'rooms' AS kind, upload_seq, CAST(length(rtrim(name, ' ')) AS INTEGER) AS chars
FROM room_uploads WHERE length(rtrim(name, ' ')) > 10
UNION ALL
SELECT 'students', upload_seq, CAST(length(rtrim(name, ' ')) AS INTEGER)
FROM student_uploads WHERE length(rtrim(name, ' ')) > 30
