-- Documents that a Jaccard index of 0.8 on five-word shingles connects, from all overlapping pairs.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (
        SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(5, n_words)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles
), links AS (
    SELECT a.row_id, b.row_id AS other
    FROM sized a
    JOIN sized b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_id, row_id AS other FROM texts
    UNION
    SELECT r.row_id, l.other FROM reached r JOIN links l ON r.other = l.row_id
)
SELECT
    own.doc_id,
    (SELECT count(*) FROM shingles s WHERE s.row_id = own.row_id) AS n_shingles,
    min(member.doc_id) AS component_id,
    count(*) AS component_size
FROM texts own
JOIN reached r ON r.row_id = own.row_id
JOIN texts member ON member.row_id = r.other
GROUP BY own.row_id, own.doc_id
