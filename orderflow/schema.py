"""Schemas, names and fixed values shared by every job.

An order is the five-field protobuf message ``Order``. The same five fields
appear as typed columns on decoded messages, in store batch exports and in the
SQL order table, in different column orders and with slightly different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order fields in protobuf tag order (tags 1..5) and their defaults.
ORDER_FIELDS = ("model_number", "cost", "email", "shipping_address", "mobile_number")
STRING_FIELDS = ("model_number", "email", "shipping_address", "mobile_number")

# Protobuf field names in tag order, as written by the protobuf text format.
PROTO_FIELD_NAMES = {
    "model_number": "modelNumber",
    "cost": "cost",
    "email": "email",
    "shipping_address": "shippingAddress",
    "mobile_number": "mobileNumber",
}

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("model_number", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("email", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("mobile_number", T.StringType()),
    ]
)

# Columns of the SQL order table, in table order (cost is bigint there).
TABLE_COLUMNS = ("model_number", "cost", "email", "shipping_address", "mobile_number")

# Export field order of a CSV line and the header labels written on every file.
CSV_FIELDS = ("model_number", "shipping_address", "cost", "email", "mobile_number")
CSV_HEADER_LABELS = ("Product ID", "Shipping Address", "Cost", "Email", "Mobile Number")
CSV_HEADER = ",".join(CSV_HEADER_LABELS)

# Queue deliveries as stored in the message table.
ATTRIBUTE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("publish_id", T.StringType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("attributes", T.ArrayType(ATTRIBUTE)),
        T.StructField("payload", T.BinaryType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

# The attribute that carries the publisher's message id.
ID_ATTRIBUTE = "Order"

# Outcomes of one distinct message, and the stage label of each failure kind.
STORED, REJECTED, QUARANTINED, UNDECODABLE = "stored", "rejected", "quarantined", "undecodable"
STAGE_OF_OUTCOME = {REJECTED: "validate", UNDECODABLE: "decode", QUARANTINED: "convert"}

# Dead-letter record: description of a rule failure and the JSON keys of a failure document.
VALIDATION_FAILED = "Business Validation Failed"
FAILURE_JSON_KEYS = {
    "failed_class": "failedClass",
    "description": "description",
    "precursor_data": "precursorDataString",
    "stack_trace": "stackTrace",
    "failed_at": "timestamp",
}
# Attribute names put on each published failure document.
FAILURE_ID_ATTRIBUTE = "validation-failed-orders"
FAILURE_TIME_ATTRIBUTE = "timestamp"

# Names of the two failure counters of the ingest job.
VALIDATION_FAILED_COUNTER = "validation-failed-messages"
FAILED_COUNTER = "failed-messages"
