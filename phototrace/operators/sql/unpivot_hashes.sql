-- One row per index row and valid hash column, hex parsed to a signed 64-bit value.
SELECT image_name, line_no, hash_key,
       (('0x' || v)::UBIGINT - CASE WHEN ('0x' || v)::UBIGINT >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END)::BIGINT AS hash
FROM (UNPIVOT hash_index ON COLUMNS('.*_hash$') INTO NAME hash_key VALUE v)
WHERE regexp_full_match(v, '[0-9a-fA-F]{16}')
