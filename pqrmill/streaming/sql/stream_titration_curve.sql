-- The ligands of each topology and pH, by state.
-- uses: protonation_state
WITH points AS (
    SELECT topology_id, ph, count(*) FILTER (state = 'protonated') AS n_protonated,
        count(*) FILTER (state = 'unprotonated') AS n_unprotonated,
        count(*) FILTER (state = 'dropped') AS n_dropped
    FROM protonation_state JOIN job_manifest USING (structure_id)
    WHERE topology_id IS NOT NULL AND isfinite(ph)
    GROUP BY ALL
)
SELECT *, n_protonated / nullif(n_protonated + n_unprotonated, 0) AS protonated_share FROM points
