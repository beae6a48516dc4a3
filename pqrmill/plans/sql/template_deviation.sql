-- How far each topology ligand's charges are from its template's.
-- uses: charge_templates
WITH differences AS (
    SELECT *,
        min(resnr) OVER (PARTITION BY topology_id, state) AS template_resnr,
        finite_charge - (
            SELECT CASE WHEN count(DISTINCT t.charge) = 1 THEN min(t.charge) END
            FROM charge_templates t
            WHERE t.topology_id = own.topology_id AND t.state = own.state
                AND t.atomname = own.atomname AND isfinite(t.charge)) AS difference
    FROM topology_ligand_rows own
)
SELECT topology_id, resnr, state, template_resnr, count(difference) AS n_compared,
    round(max(abs(difference)), 6) AS max_difference, round(sum(difference), 6) AS net_difference
FROM differences
GROUP BY ALL
