-- The placed angles by topology and atom types.
-- uses: placed_terms
WITH arms AS (
    SELECT *, [points[1][i] - points[2][i] FOR i IN [1, 2, 3]] AS u,
        [points[3][i] - points[2][i] FOR i IN [1, 2, 3]] AS v
    FROM placed_terms
    WHERE kind = 'angle' AND points[1] <> points[2] AND points[3] <> points[2]
), angles AS (
    SELECT *, array_cross_product(u::DOUBLE[3], v::DOUBLE[3]) AS normal,
        degrees(atan2(sqrt(array_inner_product(normal, normal)), list_inner_product(u, v))) AS angle
    FROM arms
)
SELECT topology_id, least(types[1], types[3]) AS end_a, types[2] AS centre_type,
    greatest(types[1], types[3]) AS end_b, count(*) AS n,
    avg(angle) AS mean_angle, min(angle) AS min_angle, max(angle) AS max_angle
FROM angles
GROUP BY ALL
