"""Reference DuckDB queries over the ``documents`` table, used by the tests to compute expected results."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINE_RUNS_SQL = """
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1)::INT - 1 AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), runs AS (
    SELECT doc_id, number, list(number) OVER next_three AS numbers, list(content) OVER next_three AS run,
           list(len(regexp_extract_all(content, '[^[:space:]]+'))) OVER next_three AS words
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), passages AS (
    SELECT doc_id, number, numbers[1:span] AS numbers, run[1:span] AS run
    FROM runs, (VALUES (1), (2), (3)) AS spans(span)
    WHERE len(run) >= span AND (span = 3 OR list_sum(words[1:span]) > 50)
), repeats AS (
    SELECT * FROM passages QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS goes FROM repeats
)
SELECT doc_id, count(line) AS n_lines, count(goes) AS n_removed,
       coalesce(list(number ORDER BY number) FILTER (goes), []) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), left(any_value(text), 0)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
"""
