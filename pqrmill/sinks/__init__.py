"""Writers for result tables, append-only commit logs and PQR files."""
