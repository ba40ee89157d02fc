-- Each document's counts, failing lines and verdict under the default rules.
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS start,
            unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second, unnest(words[3:]) AS third
        FROM worded
        WHERE len(words) >= 3
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated_windows)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed,
        length(trimmed) AS chars,
        len(regexp_extract_all(line, '[|>]')) AS separators,
        chars BETWEEN 1 AND 80 AND NOT regexp_matches(trimmed, '[.!?…:;。！？؟।]["''”’»)\]]*$')
            OR len(regexp_extract_all(line, '[[:punct:]]')) - 4 > 0.25 * chars AS punctuation,
        separators >= 2 AND chars <= 30 * (separators + 1)
            OR chars <= 30 AND regexp_full_match(trimmed,
                '(about us|back to top|contact|contact us|home|log in|menu|next|previous|read more'
                || '|search|share|sign in|sign up|skip to content)[[:punct:] ]*', 'i')
            AS navigation,
        chars <= 200 AND regexp_matches(trimmed,
            'all rights reserved|cookie policy|enable javascript|lorem ipsum|privacy policy'
            || '|subscribe to our newsletter|terms of service|terms of use|uses? cookies', 'i')
            AS boilerplate
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM worded)
), judged AS (
    SELECT doc_id,
        count(*) FILTER (chars > 0) - count(DISTINCT line) FILTER (chars > 0) AS n_dup_lines,
        count(*) FILTER (punctuation) AS punctuation_lines,
        count(*) FILTER (navigation) AS navigation_lines,
        count(*) FILTER (boilerplate) AS boilerplate_lines,
        sum(if(punctuation OR navigation OR boilerplate, chars, 0)) / greatest(sum(chars), 1)
            AS lost_share
    FROM lines
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.4 AS kept,
    punctuation_lines, navigation_lines, boilerplate_lines, lost_share
FROM worded JOIN judged USING (doc_id) LEFT JOIN repeated USING (doc_id)
