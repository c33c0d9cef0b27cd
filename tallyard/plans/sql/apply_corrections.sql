-- The receipt table after the last update or deletion of each key.
WITH members AS (SELECT * FROM view_members WHERE view_name = 'stored_receipts'),
latest AS (
    SELECT * FROM receipt_corrections
    WHERE change_kind IN ('update', 'delete')
    QUALIFY change_no = max(change_no) OVER (PARTITION BY receipt_id, sold_at)
), targeted AS (
    SELECT *, change_kind = 'update' AND new_sold_at IS NOT NULL AS moves,
        (SELECT min(m.member_name) FROM members m
         WHERE m.range_start <= new_sold_at AND new_sold_at < m.range_end) AS home
    FROM stored_receipts LEFT JOIN latest USING (receipt_id, sold_at)
), judged AS (
    SELECT *,
        CASE WHEN change_kind IS NULL THEN 'kept'
             WHEN moves AND (home IS NULL OR EXISTS (
                 SELECT 1 FROM targeted other
                 WHERE other.receipt_id = t.receipt_id
                     AND (other.sold_at <> t.sold_at OR other.member_name <> t.member_name)
                     AND (other.sold_at = t.new_sold_at
                          OR (other.moves AND other.new_sold_at = t.new_sold_at))))
             THEN 'refused' ELSE 'updated' END AS effect
    FROM targeted t
    WHERE change_kind IS DISTINCT FROM 'delete'
)
SELECT receipt_id,
    if(effect = 'updated' AND moves, new_sold_at, sold_at) AS sold_at,
    if(effect = 'updated' AND moves, home, member_name) AS member_name,
    if(effect = 'updated', coalesce(new_total_cents, total_cents), total_cents) AS total_cents,
    effect
FROM judged
