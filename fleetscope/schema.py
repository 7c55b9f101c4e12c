"""Column names and schemas of the stored table and of every arrival path."""

from __future__ import annotations

from pyspark.sql import types as T

# The reading key: one stored row per instant, host, GPU slot and metric.
KEY = ["ts", "hostname", "gpu_id", "metric_name"]

# Stored columns, in table order.
STORED_COLUMNS = [
    "ts", "hostname", "gpu_id", "metric_name", "value",
    "device", "uuid", "model_name", "labels_raw", "message_id",
]

STORED_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("hostname", T.StringType(), False),
    T.StructField("gpu_id", T.StringType(), False),
    T.StructField("metric_name", T.StringType(), False),
    T.StructField("value", T.DoubleType(), False),
    T.StructField("device", T.StringType(), False),
    T.StructField("uuid", T.StringType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("labels_raw", T.StringType(), False),
    T.StructField("message_id", T.StringType(), False),
])

# The nine columns a CSV export must name in its header, in check order.
CSV_REQUIRED = [
    "timestamp", "metric_name", "gpu_id", "device", "uuid",
    "modelName", "Hostname", "value", "labels_raw",
]

# The nine string fields of a message, in the order of CSV_REQUIRED.
MESSAGE_FIELDS = [
    "timestamp", "metric_name", "gpu_id", "device", "uuid",
    "model_name", "hostname", "value", "labels_raw",
]

# Fields that must be non-empty, in the order the first failure is reported.
REQUIRED_FIELDS = ["timestamp", "metric_name", "uuid", "value"]

# A lookup entry, as the API returns it.
ENTRY_COLUMNS = ["timestamp", "metric_name", "value", "hostname", "gpu_id", "model_name"]

ENTRY_TYPE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("gpu_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
])

# A queued message as delivered: its id and the nine string fields.
QUEUED_MESSAGE_TYPE = T.StructType(
    [T.StructField("message_id", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS]
)

CONSUME_RESPONSE_SCHEMA = T.StructType([
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("delivery_id", T.StringType()),
        T.StructField("lease_expires", T.StringType()),
        T.StructField("message", QUEUED_MESSAGE_TYPE),
    ]))),
])

# Raw table schemas, as the arrival paths land them.
EXPORTS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("producer_host", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUEUE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("producer", T.StringType()),
    T.StructField("body", T.StringType()),
])

CONSUME_RESPONSES_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

LOOKUP_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

# Largest publish body the queue admits, in UTF-8 bytes.
MAX_BODY_BYTES = 65536

# Consecutive bad CSV records at which a producer stops reading a file.
BREAKER_LIMIT = 10

# Deliveries after which the queue drops a message that never converts.
MAX_DELIVERIES = 3

# Row cap of one lookup.
LOOKUP_CAP = 1000

# Host name used when neither the record nor the producer names one.
UNKNOWN_HOST = "unknown-host"
