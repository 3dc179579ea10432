-- Attempts and distinct error texts per failing image.
SELECT image_name, job_number, count(*)::BIGINT AS attempts, list_sort(list(DISTINCT error)) AS errors
FROM fetch_failures GROUP BY image_name, job_number
