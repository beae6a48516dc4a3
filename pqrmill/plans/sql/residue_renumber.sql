-- Each atom with the rank of its integer residue number.
-- uses: archived_atoms
SELECT structure_id, atom_pos, residue_number,
    dense_rank() OVER (PARTITION BY structure_id ORDER BY residue_number::BIGINT) AS mol
FROM archived_atoms WHERE regexp_full_match(residue_number, '[+-]?[0-9]{1,18}')
UNION ALL
SELECT structure_id, atom_pos, residue_number, NULL
FROM archived_atoms WHERE NOT regexp_full_match(residue_number, '[+-]?[0-9]{1,18}')
