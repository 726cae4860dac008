-- Each well-framed message with the schema text registered under its id.
WITH f AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
           ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id
    FROM change_frames
    WHERE value IS NOT NULL AND octet_length(value) > 5 AND substr(hex(value), 1, 2) = '00'
), r AS (SELECT id, min(schema) AS schema FROM writer_schemas GROUP BY id)
SELECT f.topic, f."partition", f."offset", f.schema_id, r.schema, r.schema IS NOT NULL AS found
FROM f LEFT JOIN r ON r.id = f.schema_id
