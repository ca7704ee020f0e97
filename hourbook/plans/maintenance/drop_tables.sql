-- A trial run drops full copies of the given tables.
-- uses: read_tables
SELECT table_name, false AS in_store, false AS in_catalog, row_count AS rows_before,
       NULL::BIGINT AS row_count
FROM read_tables
