-- One row per distinct message of the Avro log.
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", key, value, timestamp, timestampType
FROM change_frames
