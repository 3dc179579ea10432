-- Original-hash values held by two or more images of the compacted index.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
)
SELECT lower(original_hash) AS hash, count(*)::BIGINT AS images, list_sort(list(image_name)) AS image_names
FROM c WHERE regexp_full_match(original_hash, '[0-9a-fA-F]{16}')
GROUP BY lower(original_hash) HAVING count(*) >= 2
