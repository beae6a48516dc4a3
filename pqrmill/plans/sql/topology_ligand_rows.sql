-- The rows of the topology ligands that have a state.
-- uses: archived_topology_atoms
SELECT *, CASE count(*) OVER (PARTITION BY topology_id, resnr)
    WHEN 13 THEN 'protonated' WHEN 12 THEN 'unprotonated' END AS state
FROM archived_topology_atoms
WHERE resname = 'APT'
QUALIFY state IS NOT NULL
