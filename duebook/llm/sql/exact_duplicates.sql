-- Documents whose texts are equal without their white space, and the one of each group that stays.
SELECT
    doc_id,
    first_value(doc_id) OVER by_claim AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER by_claim = 1 AS kept,
    sha256(bare) AS text_sha256
FROM (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
WINDOW by_claim AS (PARTITION BY bare ORDER BY code_points DESC, doc_id NULLS LAST)
