SELECT row_key, family, qualifier, write_id, cell_value FROM cells
