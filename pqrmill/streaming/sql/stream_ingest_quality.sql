-- The uploads of every hour.
-- uses: atom_line_fields, record_length_check
SELECT to_timestamp(floor(epoch(lines.sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
    count(DISTINCT structure_id) AS n_files, count(atom_pos) AS n_atom_lines,
    count(reason) AS n_bad, count(line_length) AS n_odd_length
FROM (SELECT DISTINCT * FROM pdb_lines) lines
LEFT JOIN atom_line_fields USING (structure_id, line_no)
LEFT JOIN record_length_check USING (structure_id, line_no)
GROUP BY ALL
