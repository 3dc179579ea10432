-- Compacted index rows whose object was deleted from the listing or changed since it was hashed.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
),
imgs AS (
  SELECT DISTINCT ON (key) key, coalesce(regexp_replace(etag, '^"+|"+$', '', 'g'), '') AS etag
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0
    AND NOT (ends_with(key, 'url.txt') OR ends_with(key, 'job_data.txt') OR ends_with(key, '/') OR contains(key, '/__MACOSX/') OR starts_with(split_part(key, '/', -1), '._'))
    AND (ends_with(lower(key), '.png') OR ends_with(lower(key), '.jpg') OR ends_with(lower(key), '.jpeg') OR ends_with(lower(key), '.bmp') OR ends_with(lower(key), '.gif'))
),
r AS (
  SELECT c.image_name, c.line_no,
         CASE WHEN imgs.key IS NULL THEN 'deleted'
              WHEN s.etag IS DISTINCT FROM imgs.etag THEN 'changed' END AS status
  FROM c LEFT JOIN imgs ON imgs.key = c.image_name LEFT JOIN seen_state s ON s.key = c.image_name
)
SELECT * FROM r WHERE status IS NOT NULL
