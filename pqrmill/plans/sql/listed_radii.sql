-- Each listed name with its radius, which is null where its entries disagree.
-- uses: forcefield_ingest
SELECT forcefield_id, resname AS residue_name, atom_name AS lookup_name,
    CASE WHEN count(DISTINCT radius) = 1 THEN min(radius) END AS radius
FROM forcefield_ingest
GROUP BY ALL
