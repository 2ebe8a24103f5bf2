-- Each step judges one table and carries along the rows loaded so far, which are the parents for the next.
WITH RECURSIVE incoming AS MATERIALIZED {{incoming_claims}}, steps (step, turn, table_name, row_id, claim, outcome) AS (
    SELECT 0, -1, '', 0::BIGINT, '', 'loaded'
    UNION ALL (
        WITH loaded AS (
            SELECT max(step) AS step, list(claim) AS held FROM steps WHERE outcome = 'loaded'
        ), screened AS (
            SELECT incoming.*, coalesce(fault, CASE WHEN NOT list_has_all(held, needs) THEN 'orphan' END) AS first_fault
            FROM incoming
            JOIN loaded ON turn = step + 1
        ), keyed AS (
            SELECT *, coalesce(
                first_fault,
                CASE WHEN row_id > min(row_id) OVER (PARTITION BY first_fault, claims[1]) THEN 'duplicate_key' END
            ) AS second_fault
            FROM screened
        )
        SELECT turn, turn, table_name, row_id, claims[1], coalesce(
            second_fault,
            CASE
                WHEN turn = 1 AND row_id > min(row_id) OVER (PARTITION BY second_fault, claims[2])
                THEN 'duplicate_email'
            END,
            'loaded'
        )
        FROM keyed
        UNION ALL
        SELECT step + 1, turn, table_name, row_id, claim, outcome FROM steps WHERE outcome = 'loaded' AND step < 3
    )
)
SELECT table_name, row_id, outcome FROM steps WHERE step = turn
