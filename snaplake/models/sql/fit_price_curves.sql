WITH centred AS (
    SELECT supplier, (tube_assembly_id, quote_date) AS offer_id,
        ln(quantity) - avg(ln(quantity)) OVER offer AS x, ln(cost) - avg(ln(cost)) OVER offer AS y
    FROM offer_quotes WINDOW offer AS (PARTITION BY tube_assembly_id, supplier, quote_date)
    QUALIFY count(DISTINCT quantity) OVER offer > 1
)
SELECT supplier, count(DISTINCT offer_id) AS offers, count(*) AS points,
    pow(2, sum(x * y) / sum(x * x)) AS doubling_factor
FROM centred GROUP BY 1
