WITH current_rooms AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_seq DESC) AS rn FROM room_uploads WHERE id IS NOT NULL) WHERE rn = 1),
mapping AS (
  SELECT room_id, new_id FROM (
    SELECT room_id, new_id, row_number() OVER (PARTITION BY room_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM room_changes WHERE lower(trim(action)) = 'rekey' AND new_id IS NOT NULL) WHERE rn = 1),
moved AS (
  SELECT CASE WHEN m.new_id IS NOT NULL AND m.new_id <> r.id THEN m.new_id ELSE r.id END AS room_id, r.id AS old_id
  FROM current_rooms r LEFT JOIN mapping m ON m.room_id = r.id)
SELECT room_id, old_id, count(*) OVER (PARTITION BY room_id) > 1 AS key_clash FROM moved
