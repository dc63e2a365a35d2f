WITH
-- The current snapshots: all rows of each table's own newest day.
quotes AS (
    SELECT * EXCLUDE (ingest_date, loaded_at) FROM price_quote
    WHERE ingest_date = (SELECT max(ingest_date) FROM price_quote)
),
bills AS (
    SELECT * EXCLUDE (ingest_date, loaded_at) FROM bill_of_materials
    WHERE ingest_date = (SELECT max(ingest_date) FROM bill_of_materials)
),
components AS (
    SELECT * EXCLUDE (ingest_date, loaded_at) FROM comp_boss
    WHERE ingest_date = (SELECT max(ingest_date) FROM comp_boss)
),
costed_quotes AS (SELECT * FROM quotes WHERE isfinite(cost) AND cost > 0),
offer_quotes AS (
    SELECT * FROM costed_quotes
    WHERE tube_assembly_id IS NOT NULL AND supplier IS NOT NULL AND quote_date IS NOT NULL AND quantity > 0
),
-- A quote's price on a day: its least cost in the last load of that day that has it.
daily_prices AS (
    SELECT tube_assembly_id, supplier, quote_date, quantity, ingest_date, cost FROM price_quote
    WHERE isfinite(cost) AND tube_assembly_id IS NOT NULL AND supplier IS NOT NULL
        AND quote_date IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tube_assembly_id, supplier, quote_date, quantity, ingest_date ORDER BY loaded_at DESC, cost
    ) = 1
),
-- The bills with their slots as two lists, and as one row per slot.
listed_bill_history AS (
    SELECT tube_assembly_id, ingest_date,
        list_value(*COLUMNS('component_id_\d')) AS ids, list_value(*COLUMNS('quantity_\d')) AS counts
    FROM bill_of_materials
),
listed_bills AS (FROM listed_bill_history WHERE ingest_date = (SELECT max(ingest_date) FROM bill_of_materials)),
slot_history AS (
    SELECT tube_assembly_id, ingest_date, slot::INTEGER AS slot, ids[slot] AS componente, counts[slot] AS quantidade
    FROM listed_bill_history, range(1, 9) AS numbers(slot)
),
slots AS (FROM slot_history WHERE ingest_date = (SELECT max(ingest_date) FROM bill_of_materials)),
uses AS (
    SELECT DISTINCT tube_assembly_id, componente AS component_id FROM slots
    WHERE tube_assembly_id IS NOT NULL AND componente != 'NA'
),
-- The slots of each assembly's greatest bill.
chosen_slots AS (
    SELECT tube_assembly_id, unnest(list_value(*COLUMNS('component_id_\d'))) AS componente,
        unnest(list_value(*COLUMNS('quantity_\d'))) AS quantidade
    FROM (
        SELECT DISTINCT ON (tube_assembly_id) * FROM bills WHERE tube_assembly_id IS NOT NULL
        ORDER BY COLUMNS(*) DESC NULLS LAST
    )
),
-- The nested materials for every combination of a day of bills and a day of components.
nested_history AS (
    SELECT s.ingest_date AS bill_day, c.ingest_date AS component_day, tube_assembly_id, list({
        texts: [componente, quantidade, component_id, component_type_id, type, connection_type_id, outside_shape,
            base_type, bolt_pattern_long, bolt_pattern_wide, groove, base_diameter, shoulder_diameter,
            unique_feature, orientation, weight],
        height_over_tube: height_over_tube
    } ORDER BY componente DESC, quantidade DESC, component_type_id DESC, type DESC, connection_type_id DESC,
        outside_shape DESC, base_type DESC, height_over_tube DESC, bolt_pattern_long DESC, bolt_pattern_wide DESC,
        groove DESC, base_diameter DESC, shoulder_diameter DESC, unique_feature DESC, orientation DESC, weight DESC
    ) AS attributes
    FROM slot_history s JOIN comp_boss c ON componente = component_id
    GROUP BY ALL
),
nested AS (
    SELECT tube_assembly_id, attributes FROM nested_history
    WHERE bill_day = (SELECT max(ingest_date) FROM bill_of_materials)
        AND component_day = (SELECT max(ingest_date) FROM comp_boss)
),
served AS (
    SELECT q.* RENAME (tube_assembly_id AS price_id), n.* FROM quotes q
    LEFT JOIN nested n ON q.tube_assembly_id = n.tube_assembly_id
),
-- Every load of every source, with the row's source columns as one comparable text.
all_rows AS (
    SELECT 'price_quote' AS source, ingest_date, loaded_at, tube_assembly_id AS id,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_date, loaded_at)))) AS content
    FROM (SELECT * REPLACE (cost + 0 AS cost) FROM price_quote)
    UNION ALL
    SELECT 'bill_of_materials', ingest_date, loaded_at, tube_assembly_id,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_date, loaded_at))))
    FROM bill_of_materials
    UNION ALL
    SELECT 'comp_boss', ingest_date, loaded_at, component_id,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (ingest_date, loaded_at))))
    FROM (SELECT * REPLACE (height_over_tube + 0 AS height_over_tube) FROM comp_boss)
),
-- The landing files and their nonblank lines, split into fields.
headers AS (
    SELECT *, [
        if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])|"(")', '\1\2', 'g'), f)
        FOR f IN regexp_extract_all(header || ',', '("(?:[^"\\]|""|\\.)*"|"(?:[^"]|"")*"|[^,]*),', 1)
    ] AS names
    FROM landing_files
),
header_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name FROM headers
),
split_lines AS (
    SELECT *, [
        nullif(if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])|"(")', '\1\2', 'g'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|""|\\.)*"|"(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM landing_lines JOIN headers USING (file_id) WHERE trim(line, ' ') != ''
),
-- One row per line and header column, with the value in each type that it fits.
landing_values AS (
    SELECT line_id, file_id, position, column_name, list_position(names, column_name) = position AS is_first,
        fields[position] AS text,
        if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS INTEGER), NULL) AS as_int,
        if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS as_bigint,
        if(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(text AS DOUBLE), NULL) AS as_double,
        if(
            regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND text NOT LIKE '0000%',
            try_cast(text AS TIMESTAMP), NULL
        ) AS as_timestamp,
        is_first AND text IS NOT NULL AND CASE
            WHEN column_name IN ('annual_usage', 'min_order_quantity', 'quantity') THEN as_int IS NULL
            WHEN column_name IN ('cost', 'height_over_tube') THEN as_double IS NULL
            ELSE column_name = 'quote_date' AND as_timestamp IS NULL
        END AS misfits
    FROM split_lines JOIN header_columns USING (file_id)
),
landing_types AS (
    SELECT file_id, position, column_name, count(text) AS value_count, CASE count(text)
        WHEN 0 THEN 'string' WHEN count(as_int) THEN 'int' WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double' WHEN count(as_timestamp) THEN 'timestamp' ELSE 'string'
    END AS data_type
    FROM header_columns LEFT JOIN landing_values USING (file_id, position, column_name)
    GROUP BY file_id, position, column_name
),
-- One row per line, with maps from column name to value.
landing_rows AS (
    SELECT line_id, file_id, source, ingest_date,
        map(list(column_name), list(text)) AS texts, map(list(column_name), list(as_int)) AS ints,
        map(list(column_name), list(as_double)) AS doubles, map(list(column_name), list(as_timestamp)) AS timestamps
    FROM landing_values JOIN landing_files USING (file_id) WHERE is_first GROUP BY ALL
)
