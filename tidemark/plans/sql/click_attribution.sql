-- Each impression with every click on its ad within the following hour.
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
), pairs AS (
    SELECT i.id AS impression_id, i.ads_id, i.ts AS impression_ts, c.id AS click_id, c.ts AS click_ts
    FROM imp i LEFT JOIN clk c
      ON i.ads_id = c.ads_id AND c.ts >= i.ts AND c.ts <= i.ts + INTERVAL 1 HOUR
), outcomes AS (
    SELECT impression_id, ads_id, impression_ts, bool_or(click_ts IS NOT NULL) AS clicked
    FROM pairs GROUP BY impression_id, ads_id, impression_ts
)
SELECT * FROM pairs
