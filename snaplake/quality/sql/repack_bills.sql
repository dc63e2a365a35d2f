WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS bill FROM listed_bills),
merged AS (
    SELECT bill, part,
        if(bool_and(regexp_full_match(coalesce(pieces, ''), '[0-9]{1,6}')), sum(try_cast(pieces AS BIGINT))::VARCHAR,
            'NA') AS total
    FROM (SELECT bill, unnest(ids) AS part, unnest(counts) AS pieces FROM numbered)
    WHERE part != 'NA' GROUP BY bill, part
),
packed AS (SELECT bill, list(part ORDER BY part) AS parts, list(total ORDER BY part) AS totals FROM merged GROUP BY 1)
SELECT tube_assembly_id,
    coalesce(parts[1], 'NA') AS component_id_1, coalesce(totals[1], 'NA') AS quantity_1,
    coalesce(parts[2], 'NA') AS component_id_2, coalesce(totals[2], 'NA') AS quantity_2,
    coalesce(parts[3], 'NA') AS component_id_3, coalesce(totals[3], 'NA') AS quantity_3,
    coalesce(parts[4], 'NA') AS component_id_4, coalesce(totals[4], 'NA') AS quantity_4,
    coalesce(parts[5], 'NA') AS component_id_5, coalesce(totals[5], 'NA') AS quantity_5,
    coalesce(parts[6], 'NA') AS component_id_6, coalesce(totals[6], 'NA') AS quantity_6,
    coalesce(parts[7], 'NA') AS component_id_7, coalesce(totals[7], 'NA') AS quantity_7,
    coalesce(parts[8], 'NA') AS component_id_8, coalesce(totals[8], 'NA') AS quantity_8
FROM numbered LEFT JOIN packed USING (bill)
