-- The names with several entries.
-- uses: forcefield_ingest
SELECT forcefield_id, resname, atom_name, count(*) AS n_entries, min(line_no) AS first_line,
    min(radius) AS min_radius, max(radius) AS max_radius, count(DISTINCT radius) > 1 AS conflicting
FROM forcefield_ingest
GROUP BY ALL
HAVING count(*) > 1
