"""DuckDB SQL for the quality rules and near-duplicate components of the ``documents`` table."""

_WORD = r"'[^\x20\x09-\x0D]+'"

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words
    FROM documents
), lines AS (
    SELECT *, if(regexp_matches(line, '\pL'), lower(regexp_replace(line, '\PL', '', 'g')),
                 regexp_replace(line, '[\s\v]', '', 'g')) AS plain
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
          FROM texts)
    WHERE regexp_matches(line, {_WORD})
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats, count(*) FILTER (goes) AS removed,
           sum(length(line) + 1) FILTER (goes) AS removed_chars
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, plain)
                    > greatest(4, least(count(DISTINCT content) OVER (PARTITION BY source) / 100,
                                        10)) AS goes
          FROM lines)
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS place,
           unnest([words[n + 1 : n + 5] FOR n IN range(len(words) - 4)]) AS five
    FROM texts
), by_window AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeats, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(removed, 0) AS n_lines_removed,
           (10 * (length(body) - removed_chars) < greatest(400, 3 * length(body))) IS TRUE
               AS depleted
    FROM texts LEFT JOIN by_line USING (doc_id) LEFT JOIN by_window USING (doc_id)
)
SELECT * EXCLUDE (n_lines_removed, depleted), NOT (base_failed OR depleted) AS kept,
       n_lines_removed, depleted
FROM measured
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n + 1 : n + 5] FOR n IN range(greatest(1, len(words) - 4))]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT origin, b FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY 1, 2
"""
