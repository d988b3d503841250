"""Writers: versioned tables, the key-value counter store and relational upserts."""
