WITH sequences AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM sequences WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, length, unnest(generate_series(1, len(words) - length + 1)) AS first,
           unnest([array_to_string(words[place:place + length - 1], ' ')
                   FOR place IN generate_series(1, len(words) - length + 1)]) AS phrase
    FROM sequences JOIN lengths ON doc_id IS NOT NULL OR length = least(len(words), 13)
), hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.first, own.first + own.length)) AS word
    FROM windows own JOIN windows item USING (phrase)
    WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM sequences WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
