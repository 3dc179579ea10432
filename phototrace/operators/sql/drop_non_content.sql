-- Listing entries that are content.
SELECT key, job_number FROM (SELECT DISTINCT ON (key) split_part(substr(key, 13), '/', 1) AS job_number, key,
         coalesce(regexp_replace(etag, '^"+|"+$', '', 'g'), '') AS etag, coalesce(size, 0)::BIGINT AS size, last_modified, bucket
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0) WHERE NOT (ends_with(key, 'url.txt') OR ends_with(key, 'job_data.txt') OR ends_with(key, '/') OR contains(key, '/__MACOSX/') OR starts_with(split_part(key, '/', -1), '._'))
