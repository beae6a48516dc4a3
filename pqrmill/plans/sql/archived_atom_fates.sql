-- Each archived atom with its manifest ids, state and fate.
-- uses: alignment_check, protonation_state, charge_templates
WITH lacking AS (
    SELECT structure_id
    FROM protonation_state
    JOIN job_manifest USING (structure_id)
    ANTI JOIN charge_templates USING (topology_id, state)
    WHERE state <> 'dropped'
)
SELECT atoms.*, topology_id, forcefield_id,
    if(residue_name = 'COR', 'core', ligands.state) AS state,
    CASE WHEN residue_name NOT IN ('COR', 'APT') THEN 'other_residue'
        WHEN residue_name = 'APT' AND ligands.state = 'dropped' THEN 'wrong_size'
        WHEN topology_id IS NULL OR topology_id NOT IN (SELECT topology_id FROM topology_atoms)
            THEN 'no_topology'
        WHEN structure_id IN (SELECT structure_id FROM alignment_check) THEN 'core_mismatch'
        WHEN structure_id IN (SELECT structure_id FROM lacking) THEN 'missing_template'
        ELSE 'written' END AS fate
FROM archived_atoms atoms
LEFT JOIN job_manifest USING (structure_id)
LEFT JOIN protonation_state ligands USING (structure_id, residue_number)
