SELECT file_id, position, column_name, data_type, value_count FROM landing_types
