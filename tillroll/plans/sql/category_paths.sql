WITH RECURSIVE parents AS (
  SELECT category_id::VARCHAR AS id,
         min(CASE WHEN isfinite(parent_category_id) THEN trunc(parent_category_id)::BIGINT::VARCHAR END) AS parent
  FROM category_feed GROUP BY 1
), nodes AS (
  SELECT c.id, c.parent, (c.parent IS NOT NULL AND p.id IS NULL) AS broken
  FROM parents c LEFT JOIN parents p ON c.parent = p.id
), walk(category_id, head, path, done, in_cycle) AS (
  SELECT id, id, [id], false, false FROM nodes
  UNION ALL
  SELECT w.category_id,
         CASE WHEN n.parent IS NULL OR n.broken OR list_contains(w.path, n.parent) THEN w.head ELSE n.parent END,
         CASE WHEN n.parent IS NULL OR n.broken OR list_contains(w.path, n.parent) THEN w.path
              ELSE list_prepend(n.parent, w.path) END,
         n.parent IS NULL OR n.broken OR list_contains(w.path, n.parent),
         NOT (n.parent IS NULL OR n.broken) AND list_contains(w.path, n.parent)
  FROM walk w JOIN nodes n ON n.id = w.head
  WHERE NOT w.done
)
SELECT w.category_id,
       CASE WHEN NOT w.in_cycle THEN w.path[1] END AS root_id,
       CASE WHEN NOT w.in_cycle THEN len(w.path)::INTEGER END AS depth,
       CASE WHEN NOT w.in_cycle THEN w.path END AS path,
       n.broken, w.in_cycle
FROM walk w JOIN nodes n ON n.id = w.category_id
WHERE w.done
