WITH usages AS (
    SELECT DISTINCT ON (tube_assembly_id) tube_assembly_id, annual_usage FROM quotes
    WHERE quote_date IS NOT NULL AND annual_usage >= 0 ORDER BY quote_date DESC, annual_usage DESC
),
needs AS (
    SELECT componente AS component_id, tube_assembly_id, sum(annual_usage * try_cast(quantidade AS BIGINT)) AS units
    FROM chosen_slots JOIN usages USING (tube_assembly_id)
    WHERE componente != 'NA' AND regexp_full_match(quantidade, '[0-9]{1,6}') GROUP BY ALL
)
SELECT component_id, count(*) AS assemblies, sum(units)::BIGINT AS annual_units,
    first(tube_assembly_id ORDER BY units DESC, tube_assembly_id) AS top_assembly
FROM needs GROUP BY 1
