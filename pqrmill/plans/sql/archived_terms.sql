-- Each archived term with the atoms that its numbers stand for.
-- uses: archived_topology_atoms
WITH terms AS (
    SELECT DISTINCT *,
        [ai, aj, ak, ah][1:list_position(['bond', 'angle', 'dihedral'], kind) + 1] AS numbers
    FROM bonded_terms
    WHERE kind IN ('bond', 'angle', 'dihedral')
), ends AS (
    SELECT topology_id, kind, term_no, typ, numbers, slot, count(atom_pos) AS n_rows,
        min(atom_pos) AS atom_pos, min(atomname) AS atomname, min(atomtype) AS atomtype
    FROM (SELECT *, unnest(numbers) AS atomnr, generate_subscripts(numbers, 1) AS slot FROM terms)
    LEFT JOIN archived_topology_atoms USING (topology_id, atomnr)
    GROUP BY ALL
)
SELECT topology_id, kind, term_no, typ, numbers, min(n_rows) AS fewest, max(n_rows) AS most,
    list(atom_pos ORDER BY slot) AS positions, list(atomname ORDER BY slot) AS names,
    list(atomtype ORDER BY slot) AS types
FROM ends
GROUP BY ALL
