-- Runs of missing offsets per topic partition across the three logs.
WITH o AS (
    SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM change_frames
        UNION ALL SELECT topic, "partition", "offset" FROM impression_events
        UNION ALL SELECT topic, "partition", "offset" FROM click_events)
), l AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM o
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
