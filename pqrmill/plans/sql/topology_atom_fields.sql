-- Every data line of an atoms section, and the reason if it is bad.
-- uses: topology_line_tokens
SELECT topology_id, line_no, line,
    row_number() OVER (PARTITION BY topology_id ORDER BY line_no) - 1 AS atom_pos,
    integers[1] AS atomnr, tokens[2] AS atomtype, tokens[3] AS resnr, tokens[4] AS resname,
    tokens[5] AS atomname, integers[6] AS chargegrp, decimals[7] AS charge, decimals[8] AS mass,
    replace(tokens[9], '.', '') AS element,
    CASE WHEN len(tokens) < 9 THEN 'too_short'
        WHEN list_count([atomnr, chargegrp, charge, mass]) < 4 THEN 'bad_number' END AS reason
FROM topology_line_tokens
WHERE line_kind = 'data' AND section = 'atoms'
