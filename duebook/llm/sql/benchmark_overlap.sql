-- Every window of every benchmark item, looked for at every word of every document.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), places AS (
    SELECT
        *,
        list(word) OVER (
            PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (
        SELECT
            row_id, is_item, id, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), hits AS (
    SELECT d.row_id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + len(i.ahead))) AS place
    FROM places d
    JOIN places i ON d.word = i.word AND d.ahead[1:len(i.ahead)] = i.ahead
    WHERE NOT d.is_item AND i.is_item AND len(i.ahead) = least(10, i.n_words)
), totals AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits
    GROUP BY row_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN totals USING (row_id)
WHERE NOT is_item
