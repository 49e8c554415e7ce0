WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
