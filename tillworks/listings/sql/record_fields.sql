-- Every raw listing record with its outcome and, unless it is empty or malformed, its fields as text.
WITH judged AS (
    SELECT
        record_no,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        CASE
            WHEN record_text = '' THEN 'empty'
            WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){1,15}') THEN 'malformed'
            WHEN len(raw) < 15 THEN 'padded'
            ELSE 'ok'
        END AS outcome
    FROM listing_records
), unquoted AS (
    SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS texts FROM judged
), cleared AS (
    SELECT
        record_no,
        outcome,
        [
            CASE WHEN outcome IN ('ok', 'padded') AND t NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN t END
            FOR t IN texts
        ] AS f
    FROM unquoted
)
SELECT
    record_no, outcome, f[1] AS listing_code, f[2] AS image_count, f[3] AS title, f[4] AS category, f[5] AS seller,
    f[6] AS model_no, f[7] AS rating, f[8] AS ratings_count, f[9] AS initial_price, f[10] AS final_price,
    f[11] AS in_stock, f[12] AS sizes, f[13] AS listed_on, f[14] AS description, f[15] AS shipping_fee
FROM cleared
