-- Every window of every item is compared with every passage of the same length.
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
),
passages AS (
    SELECT id, is_item, size, generate_subscripts(listed, 1) AS place, unnest(listed) AS passage
    FROM (
        SELECT id, is_item, size,
               [array_to_string(words[n:n + size - 1], ' ')
                FOR n IN range(1, len(words) - size + 2)] AS listed
        FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
    )
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc.id, item.id::VARCHAR AS item,
               unnest(range(doc.place, doc.place + doc.size)) AS word
        FROM passages AS doc JOIN passages AS item USING (passage)
        WHERE item.is_item AND NOT doc.is_item
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
