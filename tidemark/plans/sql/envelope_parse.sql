-- Impressions envelopes with before and after images, one row per message.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value FROM impression_events
), t AS (
    SELECT "partition", "offset",
           CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM m
)
SELECT "partition", "offset", json_extract_string(j, '$.op') AS op,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT) END AS ts_ms,
       CASE WHEN json_type(j, '$.before') = 'OBJECT' THEN struct_pack(
                   id := CASE WHEN json_type(j, '$.before.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.before.id') AS BIGINT) END,
                   ads_id := json_extract_string(j, '$.before.ads_id'),
                   user_id := CASE WHEN json_type(j, '$.before.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.before.user_id') AS BIGINT) END,
                   placement := json_extract_string(j, '$.before.placement'),
                   created_at := CASE WHEN json_type(j, '$.before.created_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.before.created_at') AS BIGINT) END) END AS before,
       CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN struct_pack(
                   id := CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END,
                   ads_id := json_extract_string(j, '$.after.ads_id'),
                   user_id := CASE WHEN json_type(j, '$.after.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.after.user_id') AS BIGINT) END,
                   placement := json_extract_string(j, '$.after.placement'),
                   created_at := CASE WHEN json_type(j, '$.after.created_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.after.created_at') AS BIGINT) END) END AS after
FROM t
