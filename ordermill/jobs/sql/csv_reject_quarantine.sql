-- include: sources/landed_cells
SELECT entity, file_name, line_no, column_name, cell FROM declared_cells WHERE is_invalid
