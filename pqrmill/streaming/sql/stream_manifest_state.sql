-- The winning edit of each structure.
SELECT structure_id, change_id, changed_at, change_kind = 'delete' AS deleted,
    CASE WHEN NOT deleted THEN topology_id END AS topology_id,
    CASE WHEN NOT deleted THEN forcefield_id END AS forcefield_id,
    count(*) OVER (PARTITION BY structure_id) AS n_changes
FROM (SELECT DISTINCT * FROM manifest_changes WHERE change_kind IN ('upsert', 'delete'))
QUALIFY row_number() OVER (PARTITION BY structure_id ORDER BY changed_at DESC, change_id DESC) = 1
