-- Rows of the compacted index per job and hashing recipe.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
)
SELECT job_number,
  CASE WHEN h_flip_hash IS NOT NULL AND original_hash IS NOT NULL AND v_flip_hash IS NOT NULL
         AND b_0_9_hash IS NOT NULL AND b_1_1_hash IS NOT NULL AND c_0_9_hash IS NOT NULL AND c_1_1_hash IS NOT NULL
         AND rot_m5_hash IS NOT NULL AND rot_5_hash IS NOT NULL AND zoom_10_hash IS NOT NULL THEN 'advanced'
       WHEN h_flip_hash IS NOT NULL AND original_hash IS NOT NULL AND v_flip_hash IS NOT NULL
         AND b_0_9_hash IS NULL AND b_1_1_hash IS NULL AND c_0_9_hash IS NULL AND c_1_1_hash IS NULL
         AND rot_m5_hash IS NULL AND rot_5_hash IS NULL AND zoom_10_hash IS NULL THEN 'basic'
       ELSE 'other' END AS recipe,
  count(*)::BIGINT AS rows
FROM c GROUP BY 1, 2
