WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, width, unnest([
        array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM (SELECT id, words, least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM item_windows) ON NOT is_item AND width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (phrase, width)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
