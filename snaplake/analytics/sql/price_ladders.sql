WITH steps AS (
    SELECT tube_assembly_id, supplier, quote_date, quantity, min(cost) AS price,
        lead(quantity) OVER offer - 1 AS up_to, min(cost) > lag(min(cost)) OVER offer AS rises
    FROM offer_quotes WHERE bracket_pricing = 'Yes' GROUP BY 1, 2, 3, 4
    WINDOW offer AS (PARTITION BY tube_assembly_id, supplier, quote_date ORDER BY quantity)
)
SELECT tube_assembly_id, supplier, quote_date,
    list({quantity: quantity, up_to: up_to, cost: price} ORDER BY quantity) AS tiers,
    arg_max(price, quantity) / arg_min(price, quantity) AS top_tier_ratio, coalesce(bool_or(rises), false) AS has_rise
FROM steps GROUP BY ALL
