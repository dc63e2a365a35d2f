WITH medians AS (
    SELECT tube_assembly_id, list_sort(list(cost))[(count(*) + 1) // 2] AS median_cost
    FROM costed_quotes GROUP BY 1 HAVING count(*) >= 3
)
SELECT tube_assembly_id, supplier, quote_date, quantity, cost, median_cost,
    if(cost > median_cost, 'high', 'low') AS direction
FROM costed_quotes JOIN medians USING (tube_assembly_id) WHERE cost > 16 * median_cost OR cost < median_cost / 16
