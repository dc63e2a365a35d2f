SELECT *, lag(quote_date) OVER series AS previous_date, lag(cost) OVER series AS previous_cost,
    cost / previous_cost AS cost_ratio, (quote_date::DATE - previous_date::DATE)::INTEGER AS days_between
FROM (SELECT tube_assembly_id, supplier, quantity, quote_date, min(cost) AS cost FROM offer_quotes GROUP BY ALL)
WINDOW series AS (PARTITION BY tube_assembly_id, supplier, quantity ORDER BY quote_date)
QUALIFY previous_date IS NOT NULL
