-- Schema id (big-endian unsigned bytes 2-5) and body of every well-framed message.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id,
       unhex(substr(hex(value), 11)) AS body
FROM change_frames
WHERE value IS NOT NULL AND octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00'
