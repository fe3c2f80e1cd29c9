WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [one FOR one IN string_split(body, chr(10)) IF regexp_matches(one, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 8 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_stutters,
        length(regexp_replace(body, '\PL+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}+', '', 'g')) AS n_capitals,
        len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t\r]*$')) AS n_cut_lines
    FROM split
    LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_stutters <= 3 * n_words
        AND 2 * n_dup_lines <= n_lines
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * n_letters >= word_chars
        AND 2 * n_capitals <= n_letters
        AND 10 * n_cut_lines <= 3 * greatest(n_lines, 4) AS kept
FROM measured
