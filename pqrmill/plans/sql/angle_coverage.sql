-- The angles that are implied or listed, but not both.
WITH links AS (
    SELECT topology_id, ai, aj FROM bonded_terms WHERE kind = 'bond' AND ai <> aj
    UNION
    SELECT topology_id, aj, ai FROM bonded_terms WHERE kind = 'bond' AND ai <> aj
), implied AS (
    SELECT topology_id, one.ai, aj, other.ai AS ak
    FROM links one JOIN links other USING (topology_id, aj)
    WHERE one.ai < other.ai
), listed AS (
    SELECT topology_id, least(ai, ak), aj, greatest(ai, ak)
    FROM bonded_terms
    WHERE kind = 'angle' AND ak IS NOT NULL
)
SELECT *, 'unlisted' AS problem FROM (SELECT * FROM implied EXCEPT SELECT * FROM listed)
UNION ALL
SELECT *, 'unbonded' FROM (SELECT * FROM listed EXCEPT SELECT * FROM implied)
