WITH weights AS (
    SELECT component_id, max(nullif(try_cast(weight AS DOUBLE), 9999)) AS kilograms FROM components
    WHERE regexp_full_match(weight, '[0-9]+(\.[0-9]+)?') GROUP BY 1
),
weighed AS (
    SELECT *, if(componente != 'NA' AND regexp_full_match(quantidade, '[0-9]{1,6}'),
        try_cast(quantidade AS BIGINT) * kilograms, NULL) AS load
    FROM chosen_slots LEFT JOIN weights ON componente = component_id
)
SELECT tube_assembly_id, (count(*) FILTER (componente != 'NA'))::INTEGER AS filled_slots,
    count(load)::INTEGER AS weighed_slots, sum(load) AS known_weight
FROM weighed GROUP BY 1
