-- The lines of each archived structure's PQR file that do not split into eleven usable fields.
-- uses: archive_pqr_lines
SELECT structure_id, count(*) AS n_atoms,
    count(*) FILTER (len(regexp_split_to_array(line, '[ \t]+')) <> 11) AS n_misaligned,
    count(*) FILTER (atom_id IS NULL OR isnan(list_max(numbers))) AS n_incomplete,
    n_misaligned = 0 AND n_incomplete = 0 AS readable
FROM archive_pqr_lines
GROUP BY structure_id
