-- Copies, mirrors or flips (D <= 5) between images of different jobs.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
),
cells AS (
  SELECT image_name, job_number, hash_key, ('0x' || v)::UBIGINT AS h
  FROM (UNPIVOT c ON COLUMNS('.*_hash$') INTO NAME hash_key VALUE v)
  WHERE regexp_full_match(v, '[0-9a-fA-F]{16}')
),
d AS (
  SELECT least(p.image_name, q.image_name) AS image_a, greatest(p.image_name, q.image_name) AS image_b,
         CASE WHEN p.image_name < q.image_name THEN p.job_number ELSE q.job_number END AS job_a,
         CASE WHEN p.image_name < q.image_name THEN q.job_number ELSE p.job_number END AS job_b,
         min(bit_count(xor(p.h, q.h)))::INTEGER AS distance
  FROM cells p, cells q
  WHERE p.hash_key = 'original_hash' AND q.hash_key IN ('original_hash', 'h_flip_hash', 'v_flip_hash')
    AND p.image_name <> q.image_name AND bit_count(xor(p.h, q.h)) <= 5
  GROUP BY 1, 2, 3, 4
)
SELECT image_a, job_a, image_b, job_b, distance FROM d WHERE job_a <> job_b
