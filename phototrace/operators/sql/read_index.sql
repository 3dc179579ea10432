-- The stored index rows, unchanged.
SELECT * FROM hash_index
