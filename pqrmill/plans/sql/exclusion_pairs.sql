-- The pairs of atoms at most three bonds apart.
-- uses: bond_links
WITH RECURSIVE walks AS (
    SELECT topology_id, neighbour AS start, atomnr, 1::BIGINT AS steps FROM bond_links
    UNION
    SELECT topology_id, start, neighbour, steps + 1
    FROM walks JOIN bond_links USING (topology_id, atomnr)
    WHERE steps < 3
)
SELECT topology_id, start AS ai, atomnr AS aj, min(steps) AS n_bonds
FROM walks
WHERE start < atomnr
GROUP BY ALL
