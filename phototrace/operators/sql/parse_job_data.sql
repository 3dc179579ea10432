-- job_data.txt files directly in a job folder, valid UTF-8 and non-empty, parsed line by line.
WITH f AS (
  SELECT split_part(substr(key, 13), '/', 1) AS job_number,
         string_split_regex(regexp_replace(t, '(\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}])\z', ''), '\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]') AS lines
  FROM (SELECT key, try(decode(content)) AS t FROM sidecars WHERE bucket = 'fieldphoto-archive-a2')
  WHERE starts_with(key, 'site-photos/') AND split_part(key, '/', -1) = 'job_data.txt'
    AND len(string_split(substr(key, 13), '/')) = 2 AND t IS NOT NULL AND length(t) > 0
)
SELECT job_number, regexp_replace(lines[1], '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS job_url,
       CASE WHEN len(lines) > 1 THEN regexp_replace(lines[2], '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') END AS job_id
FROM f
