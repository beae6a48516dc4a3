-- The potential at every amine nitrogen, summed over all other charges however far away.
-- uses: assign_charges
WITH placed AS (
    SELECT * FROM assign_charges
    JOIN (SELECT DISTINCT structure_id, atom_pos, x, y, z FROM structure_atoms)
        USING (structure_id, atom_pos)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
), pairs AS (
    SELECT amine.structure_id, amine.atom_pos, amine.residue_number, amine.state, other.charge,
        greatest(sqrt(
            (amine.x - other.x) ** 2 + (amine.y - other.y) ** 2 + (amine.z - other.z) ** 2
        ), 1) AS distance
    FROM placed amine
    LEFT JOIN (FROM placed WHERE charge IS NOT NULL) other
        ON other.structure_id = amine.structure_id
        AND (other.state = 'core' OR other.residue_number <> amine.residue_number)
    WHERE amine.residue_name = 'APT' AND amine.atom_name = 'N'
)
SELECT structure_id, atom_pos, residue_number, state, count(charge) AS n_sources,
    coalesce(sum(7 * charge * exp(-distance / 8) / distance), 0) AS potential
FROM pairs
GROUP BY ALL
