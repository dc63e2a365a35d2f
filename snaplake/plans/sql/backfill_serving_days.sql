WITH calendar AS (
    SELECT as_of,
        (SELECT max(ingest_date) FROM price_quote WHERE ingest_date <= as_of) AS quote_day,
        (SELECT max(ingest_date) FROM bill_of_materials WHERE ingest_date <= as_of) AS bill_day,
        (SELECT max(ingest_date) FROM comp_boss WHERE ingest_date <= as_of) AS component_day
    FROM (SELECT DISTINCT ingest_date AS as_of FROM all_rows)
)
SELECT c.*, count(q.ingest_date) AS flat_rows, count(attributes) AS matched_rows,
    coalesce(sum(len(attributes)), 0)::BIGINT AS element_count
FROM calendar c
LEFT JOIN price_quote q ON q.ingest_date = c.quote_day
LEFT JOIN nested_history n
    ON n.tube_assembly_id = q.tube_assembly_id AND n.bill_day = c.bill_day AND n.component_day = c.component_day
GROUP BY ALL
