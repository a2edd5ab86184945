WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), placed_words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS position
    FROM worded
), window_sizes AS (
    SELECT DISTINCT least(10, len(words)) AS size FROM worded WHERE is_item AND len(words) > 0
), word_windows AS (
    SELECT is_item, id, position, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM placed_words), window_sizes
    WHERE len(ahead) >= size AND (NOT is_item OR size = least(10, n_words))
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.position, doc.position + doc.size)) AS position
    FROM word_windows AS doc JOIN word_windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
