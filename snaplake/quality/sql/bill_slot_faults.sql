WITH checked AS (
    SELECT *, ids[slot] AS component_id, counts[slot] AS quantity,
        coalesce(ids[slot], 'NA') != 'NA' AS has_component, coalesce(counts[slot], 'NA') != 'NA' AS has_quantity
    FROM listed_bills, range(1, 9) AS numbers(slot)
)
SELECT tube_assembly_id, slot::INTEGER AS slot, fault, component_id, quantity
FROM checked, (VALUES ('no_quantity'), ('no_component'), ('bad_quantity'), ('after_gap'),
    ('repeated_component')) AS faults(fault)
WHERE CASE fault
    WHEN 'no_quantity' THEN has_component AND NOT has_quantity
    WHEN 'no_component' THEN has_quantity AND NOT has_component
    WHEN 'bad_quantity' THEN has_quantity AND NOT (regexp_full_match(quantity, '[0-9]+') AND ltrim(quantity, '0') != '')
    WHEN 'after_gap' THEN has_component AND slot > 1 AND coalesce(ids[slot - 1], 'NA') = 'NA'
    ELSE has_component AND list_contains(ids[1:slot - 1], component_id)
END
