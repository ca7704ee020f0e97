-- A trial run finds no catalog tables, and fills them from the given ones.
-- uses: read_tables
SELECT table_name, true AS in_store, true AS in_catalog, NULL::BIGINT AS rows_before, row_count
FROM read_tables
