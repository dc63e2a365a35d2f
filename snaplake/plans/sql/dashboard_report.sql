WITH bars AS (
    SELECT price_id, attributes IS NOT NULL AS matched, if(isfinite(cost) AND cost > 0, cost, NULL) AS cost,
        unnest(list_distinct([{chart: bar[1], label: coalesce(bar[2], 'unknown')} FOR bar IN [
            ['overview', 'all quotes'],
            ['month', date_trunc('month', quote_date)::DATE::VARCHAR],
            ['supplier', supplier],
            ['bracket_pricing', bracket_pricing],
            ['order_quantity', CASE
                WHEN quantity >= 1000 THEN '1000+' WHEN quantity >= 250 THEN '250-999' WHEN quantity >= 50 THEN '50-249'
                WHEN quantity >= 10 THEN '10-49' WHEN quantity >= 2 THEN '2-9' WHEN quantity = 1 THEN '1'
            END],
            ['known_components', coalesce(len(attributes), 0)::VARCHAR]
        ]
            || [['component_type', part.texts[4]] FOR part IN coalesce(attributes, [NULL])]
            || [['connection_type', part.texts[6]] FOR part IN coalesce(attributes, [NULL])]
            || [['outside_shape', part.texts[7]] FOR part IN coalesce(attributes, [NULL])]
        ]), recursive := true)
    FROM served
)
SELECT chart, label, count(*) AS quotes, count(DISTINCT price_id) AS assemblies,
    avg(matched::INTEGER) AS share_with_components, avg(cost) AS mean_cost, exp(avg(ln(cost))) AS typical_cost,
    min(cost) AS min_cost, max(cost) AS max_cost
FROM bars GROUP BY ALL
