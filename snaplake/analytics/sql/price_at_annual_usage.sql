WITH orders AS (
    SELECT tube_assembly_id, supplier, quote_date,
        greatest(max(annual_usage), max(min_order_quantity), min(quantity)) AS order_quantity
    FROM offer_quotes GROUP BY 1, 2, 3 HAVING max(annual_usage) > 0
)
SELECT DISTINCT ON (tube_assembly_id, supplier, quote_date) tube_assembly_id, supplier, quote_date, order_quantity,
    quantity AS tier_quantity, cost AS unit_cost, order_quantity * cost AS annual_cost
FROM orders JOIN offer_quotes USING (tube_assembly_id, supplier, quote_date)
WHERE quantity <= order_quantity ORDER BY quantity DESC, cost
