WITH spends AS (
    SELECT tube_assembly_id, min(annual_usage * cost) AS spend FROM costed_quotes
    WHERE tube_assembly_id IS NOT NULL AND annual_usage > 0 GROUP BY 1
)
SELECT tube_assembly_id, row_number() OVER ranking AS position, spend,
    sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_share
FROM spends WINDOW ranking AS (ORDER BY spend DESC, tube_assembly_id)
