-- The topologies in the archive after the accepted deliveries.
-- uses: bonded_terms_scan, archived_topology_atoms
WITH accepted AS (
    SELECT topology_id, if(topology_id IN (
        SELECT topology_id FROM topology_atoms UNION SELECT topology_id FROM bonded_terms
    ), 'replaced', 'inserted') AS origin
    FROM (SELECT topology_id FROM topology_atom_fields GROUP BY ALL HAVING count(reason) = 0)
), merged AS (
    SELECT topology_id, origin, true AS is_atom, charge
    FROM topology_atoms_scan JOIN accepted USING (topology_id)
    UNION ALL
    SELECT topology_id, origin, false, NULL FROM bonded_terms_scan JOIN accepted USING (topology_id)
    UNION ALL
    SELECT topology_id, 'kept', true, finite_charge
    FROM archived_topology_atoms ANTI JOIN accepted USING (topology_id)
    UNION ALL
    SELECT topology_id, 'kept', false, NULL
    FROM (SELECT DISTINCT * FROM bonded_terms) ANTI JOIN accepted USING (topology_id)
)
SELECT topology_id, origin, count(*) FILTER (is_atom) AS n_atoms,
    count(*) FILTER (NOT is_atom) AS n_terms, round(coalesce(sum(charge), 0), 6) AS total_charge,
    (SELECT count(*) FROM job_manifest job
        WHERE job.topology_id = merged.topology_id AND merged.origin = 'replaced') AS n_affected
FROM merged
GROUP BY topology_id, origin
