-- The uses and definitions of each atom type.
-- uses: topology_atoms_scan, atom_types_scan
WITH definitions AS (
    SELECT topology_id, name AS atomtype, count(*) AS n, arg_max(mass, line_no) AS defined_mass
    FROM atom_types_scan
    GROUP BY ALL
), counts AS (
    SELECT topology_id, atomtype, count(atom_pos) AS n_atoms, coalesce(max(n), 0) AS n_definitions,
        count(*) FILTER (round(abs(mass - defined_mass), 6) > 0.001) AS n_mass_differs
    FROM topology_atoms_scan FULL JOIN definitions USING (topology_id, atomtype)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_definitions = 0 THEN 'undefined' WHEN n_atoms = 0 THEN 'unused'
    WHEN n_definitions > 1 THEN 'redefined' WHEN n_mass_differs > 0 THEN 'mass_differs'
    ELSE 'ok' END AS status
FROM counts
