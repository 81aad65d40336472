-- Every stored request with its content type.
SELECT *,
       translate(split_part(mime, ';', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content_type
FROM traffic
