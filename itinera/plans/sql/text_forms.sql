-- Every distinct raw text with each form that cleaning or auditing can give it.
WITH spaced AS (
    SELECT DISTINCT
        value AS raw,
        regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped,
        nullif(regexp_replace(stripped, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '') AS tidy,
        split_part(tidy, '_', 1) AS head,
        trim(replace(tidy, ',', ''), ' ') AS without_commas
    FROM raw_cells
    WHERE dtype = 'string' AND value IS NOT NULL
), read_as AS (
    SELECT
        text,
        array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(text, '\p{L}+|\P{L}+|^$')], ''
        ) AS titled,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT DISTINCT unnest([stripped, tidy, head, without_commas]) AS text FROM spaced)
)
SELECT
    raw,
    tidy,
    CASE WHEN upper(tidy) = 'USA' THEN 'USA' ELSE whole.titled END AS country,
    start.titled || tidy[length(head) + 1:] AS code,
    padless.titled AS audit_country,
    regexp_replace(stripped, 'city_', 'City_', 'gi') AS audit_destination,
    whole.number,
    money.number AS amount,
    CASE WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND stripped[:4] <> '0000' THEN try_cast(stripped[:10] AS DATE) END AS day
FROM spaced
LEFT JOIN read_as whole ON whole.text = tidy
LEFT JOIN read_as start ON start.text = head
LEFT JOIN read_as padless ON padless.text = stripped
LEFT JOIN read_as money ON money.text = without_commas
