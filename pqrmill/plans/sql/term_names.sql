-- The names of the terms that resolve.
-- uses: archived_terms
SELECT topology_id, kind, term_no, typ, array_to_string(names, '-') AS name
FROM archived_terms
WHERE fewest = 1 AND most = 1
