-- uses: read_tables
SELECT stage, table_name, copies IS NOT NULL AS present, row_count * copies AS row_count
FROM read_tables, (
    VALUES ('created', 0), ('loaded', 1), ('created_again', 1),
           ('dropped', NULL), ('dropped_again', NULL)
) AS stages(stage, copies)
