"""DuckDB reference implementations of the exact corpus queries, intended for small tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LOWER_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"


def _windows(table: str, width: str) -> str:
    return f"""(SELECT * EXCLUDE (w), array_to_string(w[i:i + {width} - 1], ' ') AS win
        FROM (SELECT *, unnest(range(1, len(w) - {width} + 2)) AS i FROM {table}))"""


BENCHMARK_OVERLAP = f"""
WITH d AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
b AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS w, least(10, len(w)) AS k FROM benchmark),
sized AS (SELECT * FROM d, (SELECT DISTINCT k FROM b WHERE k > 0)),
found AS (SELECT doc_id, item, unnest(range(x.i, x.i + k)) AS word
    FROM {_windows("sized", "k")} x JOIN {_windows("b", "k")} y USING (win, k)),
hits AS (SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items FROM found GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM d LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH d AS (SELECT doc_id, {_WORDS} AS w FROM documents),
repeated AS (SELECT doc_id, i FROM {_windows("d", "35")}
    QUALIFY count(*) OVER (PARTITION BY win) > 1),
gone AS (SELECT DISTINCT doc_id, unnest(range(i, i + 35)) AS i FROM repeated),
kept AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS text
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM d)
    ANTI JOIN gone USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM d LEFT JOIN kept USING (doc_id)
"""

QUALITY_COUNTS = rf"""
WITH d AS (SELECT doc_id, {_WORDS} AS w FROM documents),
repeated AS (SELECT doc_id, i FROM {_windows("d", "8")}
    QUALIFY count(*) OVER (PARTITION BY doc_id, win) > 1),
covered AS (SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(i, i + 8)) AS word FROM repeated) GROUP BY doc_id),
lines AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    coalesce(lines.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM d JOIN documents USING (doc_id) LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE d AS (SELECT doc_id, {_LOWER_WORDS} AS w, least(2, len(w)) AS k FROM documents),
shingles AS (SELECT DISTINCT doc_id, win FROM {_windows("d", "k")} WHERE k > 0),
sizes AS (SELECT doc_id, count(win) AS n FROM d LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (win) GROUP BY a, b),
links AS (SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM d
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
WITH p AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    sha1(coalesce(html, '')) AS payload_digest,
    max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last,
    payload_bytes >= 1000 AND page_id < last AS revisit FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
    if(revisit, last, NULL) AS refers_to
FROM p
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
    {_WORDS} AS w FROM documents),
judged AS (SELECT part, concat(
        if(len(w) < 50, 'A', ''), if(100 * len(list_distinct(w)) < 65 * len(w), 'B', ''),
        if(100 * len(regexp_extract_all(t, '[A-Z]')) > 5 * length(t), 'C', ''),
        if(regexp_matches(t, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY t), 'E', '')) AS failed,
    doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
    doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic FROM d),
orders(filter_order) AS (SELECT '' UNION ALL SELECT filter_order || letter
    FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
    WHERE NOT contains(filter_order, letter)),
fates AS (SELECT *, contains(failed, filter_order[step]) AS fails,
    coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS gone_at
    FROM judged, orders, (SELECT CAST(range AS INT) AS step FROM range(1, 6))
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step, count(*) FILTER (gone_at > step) AS kept,
    count(*) FILTER (gone_at = step) AS removed,
    count(*) FILTER (fails AND gone_at < step) AS redundant,
    count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
    count(*) FILTER (gone_at = step AND good) AS good_lost,
    count(*) FILTER (gone_at = step AND toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM fates GROUP BY part, filter_order, step
"""
