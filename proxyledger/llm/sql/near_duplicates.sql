WITH RECURSIVE sequences AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[first:first + 4], ' ')
                          FOR first IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM sequences
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, max(len(shingles)) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
