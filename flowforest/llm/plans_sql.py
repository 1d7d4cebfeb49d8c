"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           md5(text) AS text_key
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT text_key, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT text_key, place,
           list(word) OVER (PARTITION BY text_key ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT text_key, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY text_key, run) > 1
), covered AS (
    SELECT text_key, count(DISTINCT place) AS repeat_words
    FROM (SELECT text_key, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY text_key
), measures AS (
    SELECT text, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')) AS dup_line_chars,
           len(regexp_extract_all(text, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS non_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS capitals
    FROM texts LEFT JOIN covered USING (text_key)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR 10 * dup_line_chars > 3 * length(measures.text) OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            OR 2 * non_letters > word_chars OR 2 * capitals > word_chars) AS kept
FROM documents JOIN measures ON measures.text = coalesce(documents.text, '')
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, words[place:place + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)
), runs AS (
    SELECT row_no, place, word,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), hits AS (
    SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS tried FROM runs) AS runs
    JOIN windows ON runs.run[1:tried] = windows.run
), found AS (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (row_no)
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND first_id IS DISTINCT FROM page_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM ranked
"""
