WITH sales AS (
    SELECT user_id, sale_price,
           date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS sale_month,
           min(sale_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM order_items
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS members FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, active_users / members AS retention,
       sum(sale_price)::DOUBLE AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, members
