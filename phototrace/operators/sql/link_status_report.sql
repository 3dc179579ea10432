-- Number of index keys per link status at 2025-01-10T00:00:00Z, zero included.
WITH keys AS (SELECT DISTINCT image_name FROM hash_index WHERE image_name IS NOT NULL),
st AS (SELECT key, CASE WHEN regexp_matches(generated_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}:?\d{2})$') THEN try_cast(generated_at AS TIMESTAMPTZ) END AS ts FROM link_state),
status AS (
  SELECT k.image_name,
    CASE WHEN st.key IS NULL THEN 'missing' WHEN st.ts IS NULL THEN 'unparsable'
         WHEN st.ts <= TIMESTAMPTZ '2025-01-10 00:00:00+00' - INTERVAL 7 DAY THEN 'expired' ELSE 'fresh' END AS status
  FROM keys k LEFT JOIN st ON st.key = k.image_name
)
SELECT s.status, count(status.image_name)::BIGINT AS keys FROM (VALUES ('fresh'), ('missing'), ('unparsable'), ('expired')) s(status) LEFT JOIN status USING (status) GROUP BY 1
