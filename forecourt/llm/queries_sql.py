"""DuckDB reference SQL for the corpus queries, covering the output columns that can be expressed in SQL."""

CONTAMINATED_WORDS = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)
),
items AS (SELECT item, words, least(len(words), 10) AS size FROM texts WHERE item IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT item, size, unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS w
    FROM items
),
stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS w
    FROM texts, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(first, first + size))))) AS n_hit,
        count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM stretches JOIN windows USING (w, size) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS repeated
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 10 * n_symbols <= n_words AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
        AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)
"""
