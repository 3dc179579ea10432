-- Link index merged with the links recorded in link state; the state's link wins.
WITH both_rows AS (
  SELECT *, 0 AS p FROM link_index
  UNION ALL SELECT key AS image_name, url AS presigned_url, generated_at, expires_at, 1 FROM link_state
)
SELECT image_name, presigned_url, generated_at, expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY p DESC, (CASE WHEN regexp_matches(generated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})$') THEN try_cast(generated_at AS TIMESTAMPTZ) END) IS NOT NULL DESC, (CASE WHEN regexp_matches(generated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})$') THEN try_cast(generated_at AS TIMESTAMPTZ) END) DESC, presigned_url DESC, coalesce(expires_at, '') DESC) AS rn FROM both_rows WHERE image_name IS NOT NULL
) WHERE rn = 1
