SELECT row_number() OVER (
    ORDER BY tube_assembly_id DESC, price_id, supplier, quote_date, annual_usage, min_order_quantity,
        bracket_pricing, quantity, cost
) AS position, * EXCLUDE (attributes)
FROM served
