WITH additions AS (
    SELECT date_trunc('month', min(created_at)) AS added_in
    FROM stored_dim_restaurant
    WHERE name IS NOT NULL AND url IS NOT NULL AND created_at IS NOT NULL
    GROUP BY lower(trim(name, ' ')), lower(trim(url, ' '))
), months AS (
    SELECT unnest(generate_series(min(added_in), max(added_in), INTERVAL 1 MONTH))::DATE AS month_start FROM additions
)
SELECT
    month_start,
    count(*) FILTER (added_in = month_start) AS added,
    count(*) FILTER (added_in >= month_start - INTERVAL 2 MONTH) AS added_three_months,
    count(*) AS total
FROM months JOIN additions ON added_in <= month_start
GROUP BY month_start
