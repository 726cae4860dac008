-- Status of every distinct message frame, checks in order.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN octet_length(value) <= 5 THEN 'too_short'
            WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic'
            ELSE 'ok' END AS status
FROM change_frames
