-- A catalog copy has the same totals as any other.
-- uses: write_tables
SELECT * FROM write_tables
