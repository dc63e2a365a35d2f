WITH offers AS (
    SELECT tube_assembly_id, supplier, quote_date, min(ingest_date) AS first_seen FROM price_quote
    WHERE tube_assembly_id IS NOT NULL AND supplier IS NOT NULL AND quote_date IS NOT NULL GROUP BY ALL
),
lists AS (
    SELECT tube_assembly_id, ingest_date AS bill_day,
        coalesce(list_sort(list(DISTINCT componente) FILTER (componente != 'NA')), []) AS parts
    FROM slot_history GROUP BY ALL
),
versions AS (SELECT *, arg_max(parts, bill_day) OVER (PARTITION BY tube_assembly_id) AS last_parts FROM lists)
SELECT o.*, bill_day, parts AS components, parts != last_parts AS bill_changed
FROM offers o ASOF LEFT JOIN versions v ON o.tube_assembly_id = v.tube_assembly_id AND first_seen >= bill_day
