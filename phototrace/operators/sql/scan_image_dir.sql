-- Images lying directly in site-photos/000000/.
SELECT DISTINCT split_part(key, '/', -1) AS filename, key AS filepath
FROM listing
WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/000000/')
  AND strpos(substr(key, 20), '/') = 0 AND length(key) > 19
  AND (ends_with(lower(key), '.png') OR ends_with(lower(key), '.jpg') OR ends_with(lower(key), '.jpeg')
       OR ends_with(lower(key), '.bmp') OR ends_with(lower(key), '.gif'))
