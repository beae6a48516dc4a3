-- What becomes of the data lines of each topology.
-- uses: topology_rejects, bonded_terms_scan
WITH fates AS (
    SELECT topology_id, 'atom' AS fate FROM topology_atoms_scan
    UNION ALL SELECT topology_id, 'atomtype' FROM atom_types_scan
    UNION ALL SELECT topology_id, 'molecule' FROM molecules_scan
    UNION ALL SELECT topology_id, kind FROM bonded_terms_scan
    UNION ALL SELECT topology_id, 'rejected' FROM topology_rejects
    UNION ALL SELECT topology_id, 'improper' FROM topology_line_tokens
        WHERE line_kind = 'data' AND improper
    UNION ALL SELECT topology_id, 'data' FROM topology_line_tokens WHERE line_kind = 'data'
)
SELECT topology_id,
    count(*) FILTER (fate = 'atom') AS n_atoms,
    count(*) FILTER (fate = 'atomtype') AS n_atomtypes,
    count(*) FILTER (fate = 'molecule') AS n_molecules,
    count(*) FILTER (fate = 'bond') AS n_bonds,
    count(*) FILTER (fate = 'angle') AS n_angles,
    count(*) FILTER (fate = 'dihedral') AS n_dihedrals,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'improper') AS n_impropers,
    count(*) FILTER (fate = 'data') - count(*) FILTER (fate <> 'data') AS n_skipped
FROM (SELECT DISTINCT topology_id FROM itp_lines) LEFT JOIN fates USING (topology_id)
GROUP BY ALL
