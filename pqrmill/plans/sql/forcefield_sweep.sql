-- Each structure's radii under every force field.
-- uses: charged_atoms, listed_radii
WITH trials AS (
    SELECT structure_id, residue_name, lookup_name, radius AS own,
        unnest((SELECT list(DISTINCT forcefield_id) FROM listed_radii)) AS forcefield_id
    FROM charged_atoms LEFT JOIN listed_radii USING (forcefield_id, residue_name, lookup_name)
)
SELECT structure_id, forcefield_id, count(*) - count(radius) AS n_missing,
    avg(radius) AS mean_radius,
    count(*) FILTER (radius IS DISTINCT FROM own) AS n_changed,
    round(max(abs(radius - own)), 6) AS max_change
FROM trials LEFT JOIN listed_radii USING (forcefield_id, residue_name, lookup_name)
GROUP BY ALL
