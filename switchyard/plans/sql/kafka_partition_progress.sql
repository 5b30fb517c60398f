-- Offset coverage per partition of the landed topic records.
WITH per_offset AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, count(*) AS n
    FROM usage_topic
    WHERE topic = 'telecom-usage'
    GROUP BY 1, 2
)
SELECT
    kafka_partition,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    CAST(sum(n) AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_offsets
FROM per_offset
GROUP BY kafka_partition
