-- Messages repeating an earlier message's key and value at a new position.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_frames WHERE value IS NOT NULL),
r AS (SELECT topic, "partition", "offset", timestamp,
             row_number() OVER w AS n,
             first_value("offset") OVER w AS first_offset,
             first_value(timestamp) OVER w AS first_ts
      FROM m WINDOW w AS (PARTITION BY topic, key, value ORDER BY "partition", "offset"))
SELECT topic, "partition", "offset", first_offset,
       (epoch_us(timestamp) - epoch_us(first_ts)) / 1e6 AS delay_s
FROM r WHERE n > 1
