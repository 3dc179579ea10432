-- The stored index unchanged, with line_no as decimal text.
SELECT * REPLACE (line_no::VARCHAR AS line_no) FROM hash_index
