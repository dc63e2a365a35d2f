WITH sides AS (
    SELECT 'quote_without_bill' AS kind, 'bill_without_quote' AS opposite, tube_assembly_id AS id FROM quotes
    UNION ALL SELECT 'bill_without_quote', 'quote_without_bill', tube_assembly_id FROM bills
    UNION ALL SELECT 'unknown_component', 'unused_component', componente FROM slots WHERE componente != 'NA'
    UNION ALL SELECT 'unused_component', 'unknown_component', component_id FROM components
),
ids AS (
    SELECT *, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain,
        count(*) AS occurrences
    FROM sides WHERE id IS NOT NULL GROUP BY ALL
)
SELECT kind, id, occurrences, EXISTS (FROM ids o WHERE o.kind = i.opposite AND o.plain = i.plain) AS near_match
FROM ids i WHERE NOT EXISTS (FROM ids o WHERE o.kind = i.opposite AND o.id = i.id)
