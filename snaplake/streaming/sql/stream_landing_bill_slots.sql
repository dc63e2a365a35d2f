SELECT ingest_date, texts['tube_assembly_id'] AS tube_assembly_id, slot::INTEGER AS slot,
    texts['component_id_' || slot] AS componente, texts['quantity_' || slot] AS quantidade
FROM landing_rows, range(1, 9) AS numbers(slot) WHERE source = 'bill_of_materials' AND componente != 'NA'
