-- For each image the earliest older image of another job within 5 bits, with job URLs and links.
WITH images AS (
  SELECT m.key AS image_name, m.job_number, m.job_url, m.last_modified, l.presigned_url,
         try_cast(CASE WHEN regexp_full_match(c.original_hash, '[0-9a-fA-F]{16}') THEN '0x' || c.original_hash END AS UBIGINT) AS o,
         try_cast(CASE WHEN regexp_full_match(c.h_flip_hash, '[0-9a-fA-F]{16}') THEN '0x' || c.h_flip_hash END AS UBIGINT) AS h,
         try_cast(CASE WHEN regexp_full_match(c.v_flip_hash, '[0-9a-fA-F]{16}') THEN '0x' || c.v_flip_hash END AS UBIGINT) AS v
  FROM {image_manifest} m JOIN {compact_hash_index} c ON c.image_name = m.key LEFT JOIN {keep_latest} l ON l.image_name = m.key
),
pairs AS (
  SELECT b.image_name, b.job_number, b.job_url, a.image_name AS source_image, a.job_number AS source_job, a.job_url AS source_url,
         least(bit_count(xor(a.o, b.o)), bit_count(xor(a.o, b.h)), bit_count(xor(a.o, b.v)), bit_count(xor(a.h, b.o)), bit_count(xor(a.v, b.o)))::INTEGER AS distance,
         b.presigned_url AS image_link, a.presigned_url AS source_link, a.last_modified AS since
  FROM images a JOIN images b ON a.job_number <> b.job_number AND a.last_modified < b.last_modified
)
SELECT * EXCLUDE (since) FROM pairs WHERE distance <= 5
QUALIFY row_number() OVER (PARTITION BY image_name ORDER BY since, source_image) = 1
