-- The manifest after all edits that count.
WITH winners AS (
    SELECT edit.*, submitted_at
    FROM manifest_changes edit LEFT JOIN job_manifest USING (structure_id)
    WHERE change_kind IN ('upsert', 'delete') AND (changed_at < submitted_at) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY structure_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT structure_id, topology_id, forcefield_id, changed_at AS updated_at,
    if(submitted_at IS NULL, 'inserted', 'updated') AS origin
FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT structure_id, topology_id, forcefield_id, submitted_at, 'kept'
FROM job_manifest ANTI JOIN winners USING (structure_id)
