WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, tube_assembly_id, quantity, supplier, ln(cost) AS y, 0::DOUBLE AS effect FROM costed_quotes
    WHERE tube_assembly_id IS NOT NULL AND supplier IS NOT NULL AND quantity > 0
    QUALIFY count(DISTINCT supplier) OVER (PARTITION BY tube_assembly_id, quantity) > 1
    UNION ALL
    SELECT sweep + 1, tube_assembly_id, quantity, supplier, y, avg(y - cell_level) OVER (PARTITION BY supplier)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY tube_assembly_id, quantity) AS cell_level FROM sweeps
        WHERE sweep < 10)
)
SELECT supplier, count(*) AS quotes, exp(max(effect)) AS price_index FROM sweeps WHERE sweep = 10 GROUP BY 1
