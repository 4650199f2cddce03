WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), phrases AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([words[i:i + 12] FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS place,
        unnest([words[i:i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM phrases)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM stretches JOIN phrases USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
