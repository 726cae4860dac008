"""Column expressions for schema-tagged binary frames.

A frame is one magic byte 0x00, the writer-schema id as a big-endian unsigned
32-bit integer, then the Avro body. All checks here are built-in expressions,
so they run in generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5

# Frame statuses, in the order they are checked.
TOMBSTONE = "tombstone"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
OK = "ok"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_status(value: str | Column = "value") -> Column:
    """'tombstone' for NULL, 'too_short' for at most 5 bytes, 'bad_magic' when
    the first byte is not 0, else 'ok'."""
    v = _col(value)
    return (F.when(v.isNull(), F.lit(TOMBSTONE))
            .when(F.octet_length(v) <= HEADER_BYTES, F.lit(TOO_SHORT))
            .when(F.hex(F.substring(v, 1, 1)) != F.lit("00"), F.lit(BAD_MAGIC))
            .otherwise(F.lit(OK)))


def frame_schema_id(value: str | Column = "value") -> Column:
    """Bytes 2-5 as an unsigned big-endian integer (0 to 4294967295)."""
    return F.conv(F.hex(F.substring(_col(value), 2, 4)), 16, 10).cast("bigint")


def frame_body(value: str | Column = "value") -> Column:
    """Bytes 6 to the end, unchanged."""
    return F.substring(_col(value), HEADER_BYTES + 1, 2_147_483_647)
