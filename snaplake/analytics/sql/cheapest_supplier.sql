WITH latest AS (
    SELECT DISTINCT ON (tube_assembly_id, quantity, supplier) * FROM offer_quotes ORDER BY quote_date DESC, cost
),
ranked AS (
    SELECT tube_assembly_id, quantity, list(supplier ORDER BY cost, supplier) AS names,
        list(cost ORDER BY cost) AS costs
    FROM latest GROUP BY ALL
)
SELECT tube_assembly_id, quantity, len(names) AS suppliers,
    names[1] AS best_supplier, costs[1] AS best_cost, names[2] AS second_supplier, costs[2] AS second_cost
FROM ranked
