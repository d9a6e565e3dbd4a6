-- Staff whose MD5('42:<id>') prefix falls below a tenth of the 32-bit range.
SELECT id, first_name, second_name FROM staff
WHERE CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.1 * 4294967296
