"""DuckDB SQL reference implementations of selected corpus jobs."""


def _words(pattern: str) -> str:
    lowercase_sql = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


def _ngrams_sql(source: str, key: str) -> str:
    """Build a subquery returning each n-gram (``run``) of ``width`` words in ``source`` and its start position (``place``)."""
    return f"""(
SELECT {key}, width, place, string_agg(word, ' ') OVER ahead AS run
FROM (SELECT {key}, width, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {source})
WINDOW ahead AS (PARTITION BY {key}, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
QUALIFY count(*) OVER ahead = width)"""


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY compared ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY compared) AS group_size,
    doc_id = keep_id AS kept,
    sha256(compared) AS text_sha256
FROM texts
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_words(r"[^\x20\x09-\x0D]+")} AS words, least(len(words), 4) AS width FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM {_ngrams_sql("texts", "doc_id")}
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS via FROM texts
    UNION SELECT doc_id, other FROM reached JOIN links ON one = via
)
SELECT doc_id, n_shingles, min(via) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

_WORDS_SQL = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, md5(text) AS digest, {_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), windows AS (
    SELECT DISTINCT item_id, run FROM {_ngrams_sql("items", "item_id, digest")}
), runs AS (
    FROM {_ngrams_sql("texts, (SELECT DISTINCT width FROM items)", "doc_id")}
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run)
), per_document AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS found,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN per_document USING (doc_id)
"""
