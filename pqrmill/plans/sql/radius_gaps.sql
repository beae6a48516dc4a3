-- The names that leave written atoms without a radius.
-- uses: charged_atoms, listed_radii
SELECT forcefield_id, residue_name, lookup_name,
    if(listed_radii.lookup_name IS NULL, 'absent', 'conflicting') AS cause,
    count(*) AS n_atoms, count(DISTINCT structure_id) AS n_structures
FROM charged_atoms LEFT JOIN listed_radii USING (forcefield_id, residue_name, lookup_name)
WHERE radius IS NULL AND forcefield_id IS NOT NULL
GROUP BY ALL
