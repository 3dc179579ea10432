-- Image keys of the stored index, repeats kept.
SELECT image_name FROM hash_index WHERE image_name IS NOT NULL
