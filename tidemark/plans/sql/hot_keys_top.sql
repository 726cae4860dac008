-- Ten busiest keys per topic of the Avro log.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM change_frames WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS messages FROM m GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank,
             sum(messages) OVER (PARTITION BY topic) AS total FROM c)
SELECT topic, rank::INTEGER AS rank, key, messages, messages / total AS share FROM r WHERE rank <= 10
