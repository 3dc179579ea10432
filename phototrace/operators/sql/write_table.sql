-- The link index as it is stored, repeats included.
SELECT image_name, presigned_url, generated_at, expires_at FROM link_index
