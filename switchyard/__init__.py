"""switchyard: customer, billing and usage analytics for a telecom lakehouse on Apache Spark.

Landing files and topic records are ingested into bronze tables with off-schema data kept,
typed and validated into silver tables with rejects quarantined, change feeds are applied as
current-state (SCD Type 1) and history (SCD Type 2) tables, events are deduplicated and
windowed by event time, and gold customer, billing and usage products are published with
reusable measures and personal-data controls.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's DataFrame API, so
it runs unchanged on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
