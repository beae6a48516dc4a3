-- The status and atom counts of every delivered structure.
-- uses: delivered_atoms
WITH cores AS (
    SELECT structure_id, list((atom_pos, atom_name) ORDER BY atom_pos) AS found
    FROM structure_ingest WHERE residue_name = 'COR' GROUP BY ALL
), topology_cores AS (
    SELECT topology_id, list((atom_pos, atomname) ORDER BY atom_pos) AS expected
    FROM topology_atoms_scan WHERE resname = 'COR' GROUP BY ALL
), lines AS (
    SELECT structure_id, count(*) AS n_in, count(reason) AS n_bad FROM atom_line_fields GROUP BY ALL
), atoms AS (
    SELECT structure_id, count(*) AS n_out, count(charge) AS n_charged, count(radius) AS n_sized,
        bool_or(lacks_template) AS lacks_template
    FROM delivered_atoms GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN submitted_at IS NULL THEN 'no_manifest'
        WHEN (topology_id IN (SELECT topology_id FROM itp_lines)
            AND forcefield_id IN (SELECT forcefield_id FROM forcefield_lines)) IS NOT TRUE
            THEN 'missing_input'
        WHEN n_bad > 0 THEN 'bad_structure'
        WHEN topology_id IN (SELECT topology_id FROM topology_atom_fields WHERE reason IS NOT NULL)
            THEN 'bad_topology'
        WHEN found IS DISTINCT FROM expected THEN 'core_mismatch'
        WHEN lacks_template THEN 'missing_template'
        WHEN n_out IS NULL THEN 'no_atoms'
        ELSE 'converted' END AS status
    FROM (SELECT DISTINCT structure_id FROM pdb_lines)
    LEFT JOIN job_manifest USING (structure_id)
    LEFT JOIN lines USING (structure_id)
    LEFT JOIN atoms USING (structure_id)
    LEFT JOIN cores USING (structure_id)
    LEFT JOIN topology_cores USING (topology_id)
)
SELECT structure_id, status, coalesce(n_in, 0) AS atoms_in,
    if(status = 'converted', n_out, 0) AS atoms_out,
    if(status = 'converted', n_out - n_charged, 0) AS no_charge,
    if(status = 'converted', n_out - n_sized, 0) AS no_radius
FROM judged
