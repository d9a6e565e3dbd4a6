-- A CSV round trip gives back the flat export unchanged.
SELECT a, b, c, d, insert_time FROM tabular_export
