-- The atom archive after the accepted deliveries.
-- uses: structure_ingest
WITH accepted AS (SELECT structure_id FROM atom_line_fields GROUP BY ALL HAVING count(reason) = 0)
SELECT *,
    if(structure_id IN (SELECT structure_id FROM structure_atoms), 'replaced', 'inserted') AS origin
FROM structure_ingest SEMI JOIN accepted USING (structure_id)
UNION ALL
SELECT DISTINCT *, 'kept' FROM structure_atoms ANTI JOIN accepted USING (structure_id)
