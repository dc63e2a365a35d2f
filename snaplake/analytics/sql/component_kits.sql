WITH RECURSIVE baskets AS (
    SELECT DISTINCT tube_assembly_id, list_distinct([id FOR id IN ids IF id != 'NA']) AS parts FROM listed_bills
    WHERE tube_assembly_id IS NOT NULL
),
grown AS (
    SELECT tube_assembly_id, parts, [part] AS kit FROM baskets, unnest(parts) AS each(part)
    UNION ALL
    SELECT tube_assembly_id, parts, list_append(kit, part) FROM grown, unnest(parts) AS each(part) WHERE part > kit[-1]
)
SELECT kit AS components, len(kit)::INTEGER AS kit_size, count(DISTINCT tube_assembly_id) AS support
FROM grown WHERE len(kit) >= 2 GROUP BY kit HAVING support >= 10
