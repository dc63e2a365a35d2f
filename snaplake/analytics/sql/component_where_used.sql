SELECT component_id, count(DISTINCT tube_assembly_id) AS assemblies, count(is_quote) AS quotes,
    count(DISTINCT supplier) AS suppliers,
    EXISTS (FROM components c WHERE c.component_id = uses.component_id) AS known
FROM uses LEFT JOIN (SELECT *, true AS is_quote FROM quotes) USING (tube_assembly_id) GROUP BY component_id
