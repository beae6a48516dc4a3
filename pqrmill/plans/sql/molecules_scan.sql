-- The good lines of the moleculetype sections.
-- uses: topology_line_tokens
SELECT topology_id, line_no, tokens[1] AS name, integers[2] AS nrexcl
FROM topology_line_tokens
WHERE line_kind = 'data' AND section = 'moleculetype' AND nrexcl IS NOT NULL
