"""The telecom lakehouse built from the generic operators: bronze, silver and gold tables
and the jobs that maintain them. Each public job takes ``(spark, root)``, where ``root``
holds one landing table per feed, and returns a DataFrame."""
