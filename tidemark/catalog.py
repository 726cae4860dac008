"""Row schemas of the captured tables, as readers declare them.

The change-log jobs take any row schema as an argument; these are the ones
the standard jobs use. ``*_TEXT`` variants read every column as text, which
keeps ids as their decimal digits exactly as captured.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.functions.envelope import string_row_schema


def _row(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CUSTOMERS_TEXT = string_row_schema("id", "first_name", "last_name", "email")
CUSTOMERS = _row(("id", T.LongType()), ("first_name", T.StringType()),
                 ("last_name", T.StringType()), ("email", T.StringType()),
                 ("phone", T.StringType()))

ADDRESSES_TEXT = string_row_schema("id", "customer_id", "street", "city", "state", "zip", "type")
ADDRESSES = _row(("id", T.LongType()), ("customer_id", T.LongType()), ("street", T.StringType()),
                 ("city", T.StringType()), ("state", T.StringType()), ("zip", T.StringType()),
                 ("type", T.StringType()))

PRODUCTS = _row(("id", T.LongType()), ("name", T.StringType()),
                ("description", T.StringType()), ("weight", T.DoubleType()))

IMPRESSIONS = _row(("id", T.LongType()), ("ads_id", T.StringType()), ("user_id", T.LongType()),
                   ("placement", T.StringType()), ("created_at", T.LongType()))

CLICKS = _row(("id", T.LongType()), ("ads_id", T.StringType()), ("user_id", T.LongType()),
              ("target_url", T.StringType()), ("created_at", T.LongType()))

KEY = _row(("id", T.LongType()))

# Columns of the tables captured by default.
CAPTURED = {"customers": CUSTOMERS_TEXT, "addresses": ADDRESSES_TEXT, "impressions": IMPRESSIONS, "clicks": CLICKS}
