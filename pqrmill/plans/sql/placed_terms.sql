-- Each term in each structure that has its atoms in place, with their points.
-- uses: archived_terms, archived_atoms
WITH ends AS (
    SELECT *, unnest(positions) AS atom_pos, unnest(names) AS atom_name,
        generate_subscripts(names, 1) AS slot
    FROM archived_terms
    WHERE fewest = 1 AND most = 1 AND list_unique(numbers) = len(numbers)
)
SELECT structure_id, topology_id, kind, term_no, numbers, names, types,
    list(point ORDER BY slot) AS points
FROM ends
JOIN job_manifest USING (topology_id)
JOIN archived_atoms USING (structure_id, atom_pos, atom_name)
GROUP BY structure_id, topology_id, kind, term_no, numbers, names, types
HAVING count(point) = len(numbers)
