-- Each protonated amine group with the first one that it is chained to.
-- uses: amine_groups
WITH RECURSIVE amines AS (
    SELECT * FROM amine_groups WHERE state = 'protonated'
), links AS MATERIALIZED (
    SELECT structure_id, a.atom_pos, b.atom_pos AS neighbour
    FROM amines a JOIN amines b USING (structure_id)
    WHERE round(list_distance(a.point, b.point), 9) <= 8
), reach AS (
    SELECT structure_id, atom_pos, atom_pos AS start FROM amines
    UNION
    SELECT structure_id, neighbour, start
    FROM reach JOIN links USING (structure_id, atom_pos)
    WHERE neighbour > start
)
SELECT structure_id, atom_pos, residue_number, patch,
    count(*) OVER (PARTITION BY structure_id, patch) AS patch_size
FROM (SELECT structure_id, atom_pos, min(start) AS patch FROM reach GROUP BY ALL)
JOIN amines USING (structure_id, atom_pos)
