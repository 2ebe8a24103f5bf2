-- Inserts one batch after another, starting from the claims that the enclosing statement names "stored".
WITH RECURSIVE batches AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY turn, batch_id) AS step,
        table_name,
        batch_id,
        count(*) AS row_count,
        count(fault) = 0 AS is_sound,
        flatten(list(claims)) AS claims,
        flatten(list(needs)) AS needs
    FROM {{incoming_claims}}
    GROUP BY table_name, turn, batch_id
), progress (step, accepted, held) AS (
    SELECT 0::BIGINT, false, coalesce(list(claim), [])
    FROM stored
    WHERE claim IN (SELECT unnest(claims || needs) FROM batches)
    UNION ALL
    SELECT step, fits, CASE WHEN fits THEN held || claims ELSE held END
    FROM (
        SELECT
            batches.step,
            held,
            claims,
            is_sound
            AND list_unique(claims) = len(claims)
            AND NOT list_has_any(held, claims)
            AND list_has_all(held, needs) AS fits
        FROM progress
        JOIN batches ON batches.step = progress.step + 1
    )
)
SELECT table_name, batch_id, row_count, accepted FROM batches JOIN progress USING (step)
