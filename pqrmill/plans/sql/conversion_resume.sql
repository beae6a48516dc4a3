-- What a restart decides for each delivered structure.
-- uses: structures_to_pqr, manifest_outputs, current_files
WITH decisions AS (
    SELECT structure_id, CASE
        WHEN output.file_path IS NULL THEN 'new'
        WHEN coalesce(output.size_bytes, 0) <= 0 THEN 'empty'
        WHEN greatest(pdb.modified_at, itp.modified_at, ff.modified_at) > output.modified_at
            THEN 'stale'
        ELSE 'done' END AS decision
    FROM job_manifest
    JOIN manifest_outputs USING (structure_id)
    SEMI JOIN pdb_lines USING (structure_id)
    LEFT JOIN current_files output ON output.file_path = pqr_file
    LEFT JOIN current_files pdb ON pdb.file_path = pdb_file
    LEFT JOIN current_files itp ON itp.file_path = itp_file
    LEFT JOIN current_files ff ON ff.file_path = ff_file
)
SELECT structure_id, decision, count(line_no) FILTER (decision <> 'done') AS lines_written
FROM decisions LEFT JOIN structures_to_pqr USING (structure_id)
GROUP BY ALL
