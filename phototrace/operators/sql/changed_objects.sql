-- Manifest images new or changed since the stored state.
WITH jobs AS (SELECT DISTINCT 'site-photos/' || split_part(substr(key, 13), '/', 1) || '/' AS job_prefix, split_part(substr(key, 13), '/', 1) AS job_number
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0),
sc AS (SELECT key, try(decode(content)) AS text FROM sidecars WHERE bucket = 'fieldphoto-archive-a2'),
j AS (
  SELECT jobs.*, jd.key IS NOT NULL AS has_jd, jd.text AS jd_text, (jd.key IS NOT NULL AND jd.text IS NULL) AS jd_bad,
         u.key IS NOT NULL AS has_url, u.text AS url_text, (u.key IS NOT NULL AND u.text IS NULL) AS url_bad,
         string_split_regex(regexp_replace(jd.text, '(\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}])\z', ''), '\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]') AS lines
  FROM jobs LEFT JOIN sc jd ON jd.key = jobs.job_prefix || 'job_data.txt'
            LEFT JOIN sc u ON u.key = jobs.job_prefix || 'url.txt'
),
meta AS (
  SELECT job_prefix, job_number, source,
    CASE WHEN source = 'job_data' THEN regexp_replace(lines[1], '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')
         WHEN source = 'url_txt' THEN url_text END AS job_url,
    CASE WHEN source = 'job_data' AND len(lines) > 1 THEN regexp_replace(lines[2], '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') END AS job_id
  FROM (SELECT *, CASE WHEN jd_bad THEN 'undecodable'
                       WHEN has_jd AND length(jd_text) > 0 THEN 'job_data'
                       WHEN url_bad THEN 'undecodable'
                       WHEN has_url THEN 'url_txt' ELSE 'none' END AS source FROM j)
),
imgs AS (SELECT * FROM (SELECT DISTINCT ON (key) split_part(substr(key, 13), '/', 1) AS job_number, key,
         coalesce(regexp_replace(etag, '^"+|"+$', '', 'g'), '') AS etag, coalesce(size, 0)::BIGINT AS size, last_modified, bucket
  FROM listing WHERE bucket = 'fieldphoto-archive-a2' AND starts_with(key, 'site-photos/') AND strpos(substr(key, 13), '/') > 0) WHERE NOT (ends_with(key, 'url.txt') OR ends_with(key, 'job_data.txt') OR ends_with(key, '/') OR contains(key, '/__MACOSX/') OR starts_with(split_part(key, '/', -1), '._')) AND (ends_with(lower(key), '.png') OR ends_with(lower(key), '.jpg') OR ends_with(lower(key), '.jpeg') OR ends_with(lower(key), '.bmp') OR ends_with(lower(key), '.gif'))),
manifest AS (
  SELECT imgs.bucket, imgs.key, imgs.etag, imgs.size, imgs.last_modified, imgs.job_number, meta.job_url, meta.job_id
  FROM imgs LEFT JOIN meta USING (job_number)
)
SELECT key, etag, job_number FROM manifest m WHERE m.etag = '' OR NOT EXISTS (SELECT 1 FROM seen_state s WHERE s.key = m.key AND s.etag = m.etag)
