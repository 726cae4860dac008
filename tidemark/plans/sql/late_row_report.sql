-- Messages later than the allowed lateness behind the greatest change time
-- already seen, per input and hour of broker time.
WITH raw AS (
    SELECT 'impressions' AS input, 7200000000 AS lateness_us, * FROM
        (SELECT DISTINCT ON (topic, "partition", "offset") value, timestamp FROM impression_events)
    UNION ALL
    SELECT 'clicks', 10800000000, * FROM
        (SELECT DISTINCT ON (topic, "partition", "offset") value, timestamp FROM click_events)
), parsed AS (
    SELECT input, lateness_us, epoch_us(timestamp) AS arrival_us,
           CASE WHEN j IS NOT NULL AND json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.ts_ms') AS BIGINT) * 1000 END AS ts_us
    FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                          AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM raw)
), seen AS (
    SELECT *, max(ts_us) OVER (PARTITION BY input ORDER BY arrival_us
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
    FROM parsed WHERE ts_us IS NOT NULL
)
SELECT input, make_timestamp((arrival_us // 3600000000) * 3600000000) AS arrival_hour,
       count(*) AS messages,
       count(*) FILTER (WHERE seen_max IS NOT NULL AND ts_us < seen_max - lateness_us) AS late_messages,
       max(seen_max - ts_us) / 1e6 AS max_behind_s
FROM seen GROUP BY ALL
