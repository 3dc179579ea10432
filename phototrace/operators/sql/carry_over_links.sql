-- A missing CSV link index created from its Parquet sibling: one row per image, latest link.
SELECT image_name, presigned_url, generated_at, expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY (CASE WHEN regexp_matches(generated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})$') THEN try_cast(generated_at AS TIMESTAMPTZ) END) IS NOT NULL DESC, (CASE WHEN regexp_matches(generated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})$') THEN try_cast(generated_at AS TIMESTAMPTZ) END) DESC, presigned_url DESC, coalesce(expires_at, '') DESC) AS rn FROM link_index WHERE image_name IS NOT NULL
) WHERE rn = 1
