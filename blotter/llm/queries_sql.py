"""DuckDB reference queries for the jobs in ``queries`` that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM documents
) WINDOW copies AS (PARTITION BY plain)"""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS words_covered
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM windows WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ) GROUP BY doc_id
), top_words AS (
    SELECT doc_id, max(uses) AS most_uses
    FROM (SELECT doc_id, count(*) AS uses FROM placed GROUP BY doc_id, word) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(list_filter(lines, lambda line:
            regexp_matches(line, '[.!?"'')”»。！？][\x20\x09-\x0D]*$'))) AS n_finished_lines,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
        coalesce(most_uses, 0) AS n_top_word
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN top_words USING (doc_id)
), judged AS (
    SELECT *, [
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(10 * n_symbols > n_words, 'many_symbols', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(2 * n_capitals > n_letters, 'mostly_capitals', NULL),
        if(5 * n_letters < 3 * word_chars, 'few_letters', NULL),
        if(word_chars < 3 * n_words OR word_chars > 12 * n_words, 'odd_word_length', NULL),
        if(10 * n_top_word > 3 * n_words, 'one_word_dominates', NULL),
        if(25 * n_finished_lines < 3 * n_lines, 'unfinished_lines', NULL),
        if(n_words > 100000, 'very_long', NULL)
    ] AS failures, coalesce(list_aggregate(failures[:8], 'string_agg', ','), '') AS reasons
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    coalesce(failures[1], failures[2]) IS NOT NULL AS base_failed, reasons = '' AS kept, reasons,
    2 AS policy_version,
    list_sum(list_transform(failures, lambda name, place: if(name IS NULL, 0, 1 << (place - 1))))
        ::BIGINT AS failed_rules,
    n_lines, n_finished_lines, n_letters, n_capitals, n_top_word
FROM judged"""
