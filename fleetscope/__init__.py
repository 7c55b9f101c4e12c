"""Fleet telemetry on Spark: ingest accelerator metrics and answer lookups over them.

Readings arrive as CSV export files, JSON publish bodies and queue delivery
responses. They are cleaned, validated and converted with native column
expressions, stored once per (ts, hostname, gpu_id, metric_name), and served
by device-listing and time-window lookups. Accounting jobs report what each
path read, rejected and stored.
"""

__version__ = "0.1.0"
