"""tidemark: change-data-capture analytics on Spark.

Decodes schema-tagged Avro and JSON change messages into append-only change
logs, rebuilds and joins current table state, attributes clicks to
impressions with interval joins, and checks the health of the capture.
"""

__version__ = "0.1.0"
