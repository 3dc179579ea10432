-- Every object under a job folder, one row per key, ETag quotes removed.
SELECT job_number, key, etag, size, last_modified FROM (SELECT DISTINCT ON (key) split_part(substr(key, 13), '/', 1) AS job_number, key,
         coalesce(regexp_replace(etag, '^"+|"+$', '', 'g'), '') AS etag, coalesce(size, 0)::BIGINT AS size, last_modified, bucket
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0)
