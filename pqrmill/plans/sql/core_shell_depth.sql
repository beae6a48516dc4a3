-- Each core atom with its nearest ligand atom along the bonds.
-- uses: bond_links
WITH RECURSIVE reached (topology_id, atomnr, depth, nearest_atomnr)
    USING KEY (topology_id, atomnr) AS (
    SELECT DISTINCT topology_id, atomnr, 0::BIGINT, atomnr FROM topology_atoms WHERE resname = 'APT'
    UNION ALL
    SELECT link.topology_id, link.neighbour, min(wave.depth) + 1, min(wave.nearest_atomnr)
    FROM reached wave
    JOIN bond_links link USING (topology_id, atomnr)
    ANTI JOIN recurring.reached seen
        ON seen.topology_id = link.topology_id AND seen.atomnr = link.neighbour
    GROUP BY link.topology_id, link.neighbour
)
SELECT *
FROM (SELECT DISTINCT topology_id, atomnr FROM topology_atoms WHERE resname = 'COR')
LEFT JOIN reached USING (topology_id, atomnr)
