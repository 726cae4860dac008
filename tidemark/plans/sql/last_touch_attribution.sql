-- Each click credited to the latest impression of its ad in the hour before it.
WITH ij AS (
    SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM impression_events)
), cj AS (
    SELECT CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM click_events)
), imp AS (
    SELECT DISTINCT
           CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END AS id,
           json_extract_string(j, '$.after.ads_id') AS ads_id,
           CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                THEN epoch_ms(TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT)) END AS ts
    FROM ij WHERE json_extract_string(j, '$.op') IN ('c', 'r')
), clk AS (
    SELECT DISTINCT
           CASE WHEN json_type(j, '$.after.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.after.id') AS BIGINT) END AS id,
           json_extract_string(j, '$.after.ads_id') AS ads_id,
           CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                THEN epoch_ms(TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT)) END AS ts
    FROM cj WHERE json_extract_string(j, '$.op') IN ('c', 'r')
), ranked AS (
    SELECT c.id AS click_id, c.ads_id, c.ts AS click_ts, i.id AS impression_id, i.ts AS impression_ts,
           row_number() OVER (PARTITION BY c.id, c.ads_id, c.ts
                              ORDER BY i.ts DESC NULLS LAST, i.id ASC NULLS LAST) AS n
    FROM clk c LEFT JOIN imp i
      ON i.ads_id = c.ads_id AND i.ts >= c.ts - INTERVAL 1 HOUR AND i.ts <= c.ts
)
SELECT click_id, ads_id, click_ts, impression_id, impression_ts FROM ranked WHERE n = 1
