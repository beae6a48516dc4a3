-- The output name of each structure and how many share it.
SELECT structure_id, regexp_replace(pdb_file, '\.[^./]*$', '') || '.pqr' AS pqr_file,
    count(pdb_file) OVER (PARTITION BY pqr_file) AS n_sharing
FROM job_manifest
