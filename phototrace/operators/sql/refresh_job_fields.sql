-- The latest row of each image with its job's present id and URL, where the job is still listed.
SELECT c.image_name, c.job_number,
       CASE WHEN j.job_number IS NULL THEN c.job_id ELSE coalesce(j.job_id, '') END AS job_id,
       CASE WHEN j.job_number IS NULL THEN c.job_url ELSE coalesce(j.job_url, '') END AS job_url,
       c.b_0_9_hash, c.b_1_1_hash, c.c_0_9_hash, c.c_1_1_hash, c.h_flip_hash, c.original_hash, c.rot_m5_hash, c.rot_5_hash, c.v_flip_hash, c.zoom_10_hash, c.line_no
FROM {compact_hash_index} c LEFT JOIN {job_metadata} j ON j.job_number = c.job_number
