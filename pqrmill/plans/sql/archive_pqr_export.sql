-- The size and checksum of each archived structure's PQR file.
-- uses: archive_pqr_lines
WITH files AS (
    SELECT structure_id, count(*) + 2 AS n_lines,
        string_agg(line, E'\n' ORDER BY chain_id, if(chain_id = 'B', residue_number, ''), atom_pos)
            || E'\nTER\nEND\n' AS text
    FROM archive_pqr_lines
    GROUP BY ALL
)
SELECT structure_id, n_lines, strlen(text) AS n_bytes, sha256(text) AS sha256 FROM files
