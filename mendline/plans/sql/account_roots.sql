WITH RECURSIVE rooted(id, root_id, depth) AS (
    SELECT id, id, 0 FROM crm_account WHERE parentid IS NULL OR parentid NOT IN (SELECT id FROM crm_account)
    UNION ALL
    SELECT child.id, root_id, depth + 1 FROM rooted JOIN crm_account child ON child.parentid = rooted.id
)
SELECT id, root_id, depth, root_id IS NULL AS in_loop FROM crm_account LEFT JOIN rooted USING (id)
