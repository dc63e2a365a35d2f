WITH used AS (
    SELECT supplier, date_trunc('month', quote_date)::DATE AS in_month, cost FROM costed_quotes
    WHERE supplier IS NOT NULL AND quote_date IS NOT NULL
),
months AS (SELECT DISTINCT supplier, in_month AS quote_month FROM used),
aged AS (SELECT *, date_diff('month', in_month, quote_month) AS age FROM months JOIN used USING (supplier))
SELECT supplier, quote_month, count(*) FILTER (age = 0) AS quotes, avg(cost) FILTER (age = 0) AS mean_cost,
    avg(cost) FILTER (age BETWEEN 0 AND 11) AS trailing_mean_cost, mean_cost / avg(cost) FILTER (age = 12) AS year_ratio
FROM aged GROUP BY 1, 2
