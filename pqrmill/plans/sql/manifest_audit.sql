-- The problems of the files that the manifest names.
-- uses: current_files
WITH inputs AS (
    SELECT structure_id, unnest(['pdb', 'itp', 'ff']) AS role,
        unnest(['.pdb', '.itp', '.DAT']) AS ending,
        unnest([pdb_file, itp_file, ff_file]) AS file_path
    FROM job_manifest
)
SELECT structure_id, role, if(file_path IS NULL, 'no_path', 'missing') AS problem, file_path
FROM inputs ANTI JOIN current_files USING (file_path)
UNION ALL
SELECT structure_id, role, 'empty', file_path
FROM inputs JOIN current_files USING (file_path) WHERE size_bytes = 0
UNION ALL
SELECT structure_id, role, 'wrong_extension', file_path
FROM inputs WHERE NOT ends_with(file_path, ending)
