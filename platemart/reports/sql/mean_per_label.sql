-- The exact two-place mean of amount per label. The enclosing query defines amounts (label, amount).
SELECT
    label,
    count(*) AS row_count,
    sign(sum(amount)) * ((200 * abs(sum(amount)) + count(amount)) // (2 * count(amount))) / 100 AS mean
FROM amounts
GROUP BY label
