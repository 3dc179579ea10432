-- The failure log after appending its fetch-error rows once more.
SELECT image_name, job_number, error FROM fetch_failures
UNION ALL SELECT image_name, job_number, error FROM fetch_failures WHERE starts_with(error, 'fetch error')
