"""Explicit input schemas, which avoid the extra scan needed for schema inference.

Timestamps use TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per logged event. This is also the column order of the CSV exports.
INTERACTIONS = StructType(
    [
        StructField("event_time", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
    ]
)

# Composite key for one user's interactions with one product.
USER_PRODUCT_KEY = ("user_id", "product_id")

# Interactions that arrive after the historical load. Each upload_date identifies one upload.
UPLOADS = StructType([StructField("upload_date", DateType()), *INTERACTIONS.fields])

# CSV exports archived as a table, one row per line of text.
ARCHIVED_LINES = "line_id bigint, file_name string, line_text string"

# The columns read from a generic event log, a product catalogue and an order table.
EVENT_LOG = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string"
)
CATALOGUE = "p_partkey bigint, p_brand string, p_type string"
ORDERS = "o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz"
