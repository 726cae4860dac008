"""Sources: message logs (batch, file stream, Kafka), the writer-schema
registry, captured-table listing and typed JSON topics."""

from tidemark.sources.message_log import (MESSAGE_ID, MESSAGE_SCHEMA, distinct_messages,
                                          kafka_message_stream, read_message_log,
                                          route_topic, stream_message_log,
                                          topic_of_table)
from tidemark.sources.registry import read_writer_schemas, schema_map, schemas_by_id

__all__ = [
    "MESSAGE_ID", "MESSAGE_SCHEMA", "distinct_messages", "kafka_message_stream",
    "read_message_log", "route_topic", "stream_message_log", "topic_of_table",
    "read_writer_schemas", "schema_map", "schemas_by_id",
]
