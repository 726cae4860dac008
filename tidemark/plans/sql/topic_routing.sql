-- The addresses table's messages, picked by its topic name.
SELECT DISTINCT ON (m."partition", m."offset") m."partition", m."offset", m.key, m.value, m.timestamp
FROM change_frames m
JOIN captured_tables t ON t.table_name = 'addresses' AND m.topic = t.topic
