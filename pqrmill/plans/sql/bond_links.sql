-- The bonds between existing atoms, in both directions.
WITH bonds AS (
    SELECT topology_id, ai, aj
    FROM bonded_terms
    SEMI JOIN (SELECT topology_id, atomnr AS ai FROM topology_atoms) USING (topology_id, ai)
    SEMI JOIN (SELECT topology_id, atomnr AS aj FROM topology_atoms) USING (topology_id, aj)
    WHERE kind = 'bond' AND ai <> aj
)
SELECT topology_id, ai AS atomnr, aj AS neighbour FROM bonds
UNION
SELECT topology_id, aj, ai FROM bonds
