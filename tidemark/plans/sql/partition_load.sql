-- Messages, offset range, tombstones and share per topic partition.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value IS NULL AS tomb
    FROM (SELECT topic, "partition", "offset", value FROM change_frames
          UNION ALL SELECT topic, "partition", "offset", value FROM impression_events
          UNION ALL SELECT topic, "partition", "offset", value FROM click_events)
), p AS (
    SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
           max("offset") AS max_offset, count(*) FILTER (WHERE tomb) AS tombstones
    FROM m GROUP BY topic, "partition"
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM p
