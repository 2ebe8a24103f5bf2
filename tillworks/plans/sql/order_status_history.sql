WITH starts AS (
    FROM (SELECT DISTINCT order_id, update_id, changed_at, status FROM order_updates)
    WINDOW in_sequence AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER in_sequence = 1 OR status IS DISTINCT FROM lag(status) OVER in_sequence
)
SELECT
    order_id,
    (row_number() OVER runs)::INTEGER AS version,
    status,
    changed_at AS valid_from,
    lead(changed_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY order_id ORDER BY changed_at, update_id)
