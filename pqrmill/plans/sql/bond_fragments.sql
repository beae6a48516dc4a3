-- Each atom with the smallest atom that it is connected to.
-- uses: bond_links
WITH RECURSIVE reach AS (
    SELECT DISTINCT topology_id, atomnr, atomnr AS start FROM topology_atoms
    UNION
    SELECT topology_id, neighbour, start
    FROM reach JOIN bond_links USING (topology_id, atomnr)
    WHERE neighbour > start
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY topology_id, fragment) AS fragment_size
    FROM (SELECT topology_id, atomnr, min(start) AS fragment FROM reach GROUP BY ALL)
)
SELECT *,
    rank() OVER (PARTITION BY topology_id ORDER BY fragment_size DESC, fragment) = 1 AS is_main
FROM sized
