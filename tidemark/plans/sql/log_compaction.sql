-- Latest message per topic and key; keys whose latest value is NULL dropped.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_frames WHERE key IS NOT NULL),
l AS (SELECT topic, key, arg_max(struct_pack("partition", "offset", value, timestamp),
                                 struct_pack("partition", "offset")) AS s
      FROM m GROUP BY topic, key)
SELECT topic, key, s."partition" AS "partition", s."offset" AS "offset", s.value AS value,
       s.timestamp AS timestamp
FROM l WHERE s.value IS NOT NULL
