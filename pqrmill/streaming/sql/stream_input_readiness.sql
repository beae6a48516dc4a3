-- When each structure has all three of its inputs.
WITH available AS (
    SELECT file_path, min(modified_at) AS since FROM file_listing WHERE size_bytes > 0 GROUP BY ALL
)
SELECT structure_id, greatest(submitted_at, pdb.since, itp.since, ff.since) AS ready_at,
    epoch_us(ready_at) - epoch_us(submitted_at) AS wait_micros
FROM job_manifest
JOIN available pdb ON pdb.file_path = pdb_file
JOIN available itp ON itp.file_path = itp_file
JOIN available ff ON ff.file_path = ff_file
