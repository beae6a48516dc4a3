-- The distances between the sources of each language, and the terms that each overuses most.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM occurrences
    GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, in_lang, count(doc) AS in_group
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *,
        1 + 1000000000 * (in_group + 5)::HUGEINT
            // sum(in_group + 5) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (in_lang + 5)::HUGEINT
            // sum(in_lang + 5) OVER (PARTITION BY lang, source) AS q
    FROM counts
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
        coalesce(sum(abs(mine.p - theirs.p)), 0) AS value
    FROM sources one
    JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares mine ON mine.lang = one.lang AND mine.source = one.source
    LEFT JOIN shares theirs
        ON theirs.lang = other.lang AND theirs.source = other.source AND theirs.term = mine.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE in_group > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
