WITH latest AS (
    SELECT DISTINCT ON (tube_assembly_id, quantity, supplier) * FROM offer_quotes ORDER BY quote_date DESC, cost
),
won AS (
    SELECT supplier, quantity, cost, lead(cost) OVER cell AS next_cost FROM latest
    WINDOW cell AS (PARTITION BY tube_assembly_id, quantity ORDER BY cost, supplier)
    QUALIFY row_number() OVER cell = 1
)
SELECT supplier, count(*) AS orders_won, count(*) - count(next_cost) AS orders_without_rival,
    sum(quantity * cost) AS order_value,
    coalesce(sum(quantity * cost) FILTER (next_cost IS NULL), 0) AS value_without_rival,
    coalesce(sum(quantity * (next_cost - cost)), 0) AS switching_cost
FROM won GROUP BY 1
