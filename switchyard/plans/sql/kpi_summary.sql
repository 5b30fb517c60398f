-- with: customer_profile
-- Headline measures over all profile rows.
SELECT
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
    CAST(count(DISTINCT CASE WHEN subscription_status = 'ACTIVE' THEN customer_id END) AS BIGINT) AS active_subscribers,
    sum(CASE WHEN subscription_status = 'ACTIVE' THEN monthly_fee END) AS monthly_revenue,
    avg(CASE WHEN subscription_status = 'ACTIVE' THEN monthly_fee END) AS avg_monthly_fee
FROM customer_profile
