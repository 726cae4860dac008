"""Sinks: idempotent table batches, JDBC and console."""
