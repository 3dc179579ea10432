-- Every distinct indexed key with whether it is listed in the main bucket and its metadata.
WITH l AS (
  SELECT DISTINCT ON (key) key, coalesce(regexp_replace(etag, '^"+|"+$', '', 'g'), '') AS etag,
         coalesce(size, 0)::BIGINT AS size, last_modified
  FROM listing WHERE bucket = 'fieldphoto-archive-a2'
)
SELECT k.image_name, l.key IS NOT NULL AS exists, l.etag, l.size, l.last_modified
FROM (SELECT DISTINCT image_name FROM hash_index WHERE image_name IS NOT NULL) k LEFT JOIN l ON l.key = k.image_name
