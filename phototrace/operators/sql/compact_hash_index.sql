-- The latest row (largest line_no) of every image name, all text as stored.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
  FROM hash_index WHERE image_name IS NOT NULL
) WHERE rn = 1
