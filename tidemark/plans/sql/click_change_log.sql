-- Clicks change log from JSON envelopes: one row per distinct message.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") value FROM click_events
), j AS (
    SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM m
)
SELECT json_extract_string(j, '$.op') AS op,
       CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END AS id,
       json_extract_string(j, '$.after.ads_id') AS ads_id,
       CASE WHEN json_type(j, '$.after.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.after.user_id') AS BIGINT) END AS user_id,
       json_extract_string(j, '$.after.target_url') AS target_url,
       CASE WHEN json_type(j, '$.after.created_at') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.after.created_at') AS BIGINT) END AS created_at,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT)) END AS ts
FROM j
