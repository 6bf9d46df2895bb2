-- Per document, the words inside any ten-word window of a benchmark item, or inside a whole shorter item.
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, width, unnest([array_to_string(words[i:i + width - 1], ' ')
                                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM item_words
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM document_words, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
