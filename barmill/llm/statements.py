"""DuckDB SQL reference implementations of some queries in :mod:`barmill.llm.queries`, used to verify them in tests."""

_LOWER_CASED = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS first FROM worded WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other, common = x.n_shingles AND common = y.n_shingles AS equal
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT
    doc_id,
    n_shingles,
    min(one) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE links.one = doc_id AND equal), doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

SHARED_LINE_REPORT = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASED.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT
        *,
        length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5 AND doc_id < max(doc_id) OVER alike AS dropped
    FROM keyed
    WINDOW alike AS (PARTITION BY key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_WORDS = rf"regexp_extract_all({_LOWER_CASED.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, words[first:first + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS first FROM items WHERE width > 0)
), places AS (
    SELECT doc_id, first, words[first:first + 9] AS ahead
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM worded)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[:width] = phrase
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
