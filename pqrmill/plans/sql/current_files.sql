-- The present state of every listed path.
SELECT * FROM file_listing
QUALIFY row_number() OVER (
    PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) = 1
