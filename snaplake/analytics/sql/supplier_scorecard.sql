WITH used AS (
    SELECT *, count(DISTINCT supplier) OVER (PARTITION BY tube_assembly_id) = 1 AS is_sole FROM costed_quotes
    WHERE supplier IS NOT NULL AND tube_assembly_id IS NOT NULL
)
SELECT supplier, count(*) AS quotes, count(DISTINCT tube_assembly_id) AS assemblies,
    count(DISTINCT tube_assembly_id) FILTER (is_sole) AS sole_assemblies,
    min(quote_date) AS first_quote, max(quote_date) AS last_quote,
    count(*) FILTER (bracket_pricing = 'Yes') / count(*) AS bracket_share, avg(cost) AS mean_cost,
        median(cost) AS median_cost
FROM used GROUP BY 1
