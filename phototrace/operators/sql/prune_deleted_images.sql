-- Keys that some table holds and the bucket's listing does not, with their rows in each table.
WITH held AS (
  SELECT image_name, 'i' AS t FROM hash_index UNION ALL SELECT key, 's' FROM seen_state
  UNION ALL SELECT key, 'l' FROM link_state UNION ALL SELECT image_name, 'x' FROM link_index
)
SELECT image_name, count(*) FILTER (t = 'i') AS index_rows, count(*) FILTER (t = 's') AS seen_rows,
       count(*) FILTER (t = 'l') AS link_state_rows, count(*) FILTER (t = 'x') AS link_index_rows
FROM held WHERE image_name IS NOT NULL AND image_name NOT IN (SELECT key FROM listing WHERE bucket = 'fieldphoto-archive-a2') GROUP BY image_name
