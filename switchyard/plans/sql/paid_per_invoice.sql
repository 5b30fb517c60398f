-- Successful, valid payments summed per invoice id (repeated payment lines count each time).
WITH lines AS (
    SELECT line FROM payment_files
    WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
),
payments AS (
    SELECT
        json_extract_string(line, '$.payment_id') AS payment_id,
        json_extract_string(line, '$.invoice_id') AS invoice_id,
        json_extract_string(line, '$.customer_id') AS customer_id,
        TRY_CAST(json_extract_string(line, '$.payment_time') AS TIMESTAMPTZ) AS payment_time,
        CASE WHEN json_type(line, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN TRY_CAST(CAST(json_extract(line, '$.amount') AS DOUBLE) AS DECIMAL(18, 2)) END AS amount,
        upper(trim(json_extract_string(line, '$.status'), ' ')) AS status
    FROM lines
)
SELECT invoice_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS paid_amount
FROM payments
WHERE payment_id IS NOT NULL AND invoice_id IS NOT NULL AND customer_id IS NOT NULL
  AND payment_time IS NOT NULL AND amount >= 0 AND status = 'SUCCESS'
GROUP BY invoice_id
