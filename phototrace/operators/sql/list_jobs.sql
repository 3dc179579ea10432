-- Job folders directly under site-photos/ in the main bucket.
SELECT DISTINCT 'site-photos/' || split_part(substr(key, 13), '/', 1) || '/' AS job_prefix, split_part(substr(key, 13), '/', 1) AS job_number
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0
