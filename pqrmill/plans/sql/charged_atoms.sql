-- The written atoms with their charge and their force-field name.
-- uses: archived_atom_fates
SELECT *,
    CASE WHEN state = 'core' THEN (
        SELECT CASE WHEN count(DISTINCT finite_charge) = 1 THEN min(finite_charge) END
        FROM archived_topology_atoms t
        WHERE t.topology_id = atom.topology_id AND t.atomnr = atom.atom_id
    ) ELSE (
        SELECT CASE WHEN count(DISTINCT t.charge) = 1 THEN min(t.charge) END
        FROM charge_templates t
        WHERE t.topology_id = atom.topology_id AND t.state = atom.state
            AND t.atomname = atom.atom_name AND isfinite(t.charge)
    ) END AS charge,
    CASE WHEN state = 'core' THEN (
        SELECT atomtype FROM archived_topology_atoms t
        WHERE t.topology_id = atom.topology_id AND t.atom_pos = atom.atom_pos
    ) ELSE atom_name END AS lookup_name
FROM archived_atom_fates atom
WHERE fate = 'written'
