-- The names that a ligand and its template hold unequally often.
-- uses: protonation_state, charge_templates
WITH ligands AS (
    SELECT structure_id, residue_number, state, topology_id
    FROM protonation_state
    JOIN job_manifest USING (structure_id)
    SEMI JOIN charge_templates USING (topology_id, state)
), names AS (
    SELECT structure_id, residue_number, atom_name, state, true AS found
    FROM ligands JOIN archived_atoms USING (structure_id, residue_number)
    WHERE residue_name = 'APT'
    UNION ALL
    SELECT structure_id, residue_number, atomname, state, false
    FROM ligands JOIN charge_templates USING (topology_id, state)
)
SELECT structure_id, residue_number, atom_name, state,
    count(*) FILTER (found) AS n_found, count(*) FILTER (NOT found) AS n_expected
FROM names
GROUP BY ALL
HAVING n_found <> n_expected
