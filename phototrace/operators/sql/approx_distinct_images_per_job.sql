-- Distinct original-hash values per job of the compacted index (exact; the query estimates).
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY line_no DESC) AS rn
                 FROM hash_index WHERE image_name IS NOT NULL) WHERE rn = 1
)
SELECT job_number, count(DISTINCT lower(original_hash))::BIGINT AS distinct_hashes
FROM c WHERE regexp_full_match(original_hash, '[0-9a-fA-F]{16}') GROUP BY job_number
