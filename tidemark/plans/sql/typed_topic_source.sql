-- Clicks read with a declared schema: op, ts_ms and after.id, after.ads_id.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", key, value FROM click_events
), j AS (
    SELECT "partition", "offset", decode(key) AS key_text,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM m
)
SELECT "partition", "offset", key_text, json_extract_string(j, '$.op') AS op,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT) END AS ts_ms,
       CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END AS id,
       json_extract_string(j, '$.after.ads_id') AS ads_id
FROM j
