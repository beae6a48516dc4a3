-- The good lines of the atomtypes sections.
-- uses: topology_line_tokens
SELECT topology_id, line_no, tokens[1] AS name, integers[2] AS atom_nr, decimals[3] AS mass,
    decimals[4] AS charge, tokens[5] AS ptype, decimals[6] AS sigma, decimals[7] AS epsilon
FROM topology_line_tokens
WHERE line_kind = 'data' AND section = 'atomtypes'
    AND list_count([atom_nr, mass, charge, sigma, epsilon]) = 5
