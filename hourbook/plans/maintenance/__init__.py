"""Table maintenance: merges, deletes, storage and validation."""
