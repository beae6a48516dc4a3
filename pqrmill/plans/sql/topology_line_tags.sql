-- The section, block, kind and tokens of every line.
-- uses: topology_line_tokens
SELECT topology_id, line_no, section, block_no, line_kind,
    coalesce(array_to_string(tokens, ' '), '') AS tokens
FROM topology_line_tokens
