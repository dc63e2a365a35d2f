WITH sides AS (
    SELECT 'assembly' AS link, true AS is_naming, tube_assembly_id AS id FROM quotes
    UNION ALL SELECT 'assembly', false, tube_assembly_id FROM bills
    UNION ALL SELECT 'component', true, componente FROM slots WHERE componente != 'NA'
    UNION ALL SELECT 'component', false, component_id FROM components
),
ids AS (
    SELECT *, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
        count(*) AS occurrences
    FROM sides WHERE id IS NOT NULL GROUP BY ALL
)
SELECT link, asked.id, min(held.id) AS matching_id, asked.occurrences
FROM ids asked JOIN ids held USING (link, plain) WHERE asked.is_naming AND NOT held.is_naming
GROUP BY ALL HAVING count(*) = 1 AND min(held.id) != asked.id
