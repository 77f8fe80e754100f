"""DuckDB reference queries for validating, on samples, the corpus jobs that have an exact result.

The queries use brute-force all-pairs comparison, without hashing, sketches or indexes. They
assume that IDs are unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(table: str, key: str, pattern: str) -> str:
    """Build SQL for one row per ``word``, with its position (``place``) from 1 to ``n_words``."""
    lowercase_sql = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
        SELECT {key}, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, regexp_extract_all({lowercase_sql}, '{pattern}') AS words FROM {table})"""


def _ngrams_sql(words_sql: str, key: str, ngram_size: int) -> str:
    """Build SQL adding the space-terminated ``phrase`` of up to ``ngram_size`` words at each word."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER along" for offset in range(ngram_size)
    )
    return f"""
        SELECT *, concat_ws(' ', {lead_exprs}) || ' ' AS phrase FROM ({words_sql})
        WINDOW along AS (PARTITION BY {key} ORDER BY place)"""


# Connected components: the minimum ID reachable from each node. ``links`` lists both directions.
_CLUSTERS_SQL = """
    reached(node, other) AS (
        SELECT node, other FROM links
        UNION
        SELECT reached.node, links.other FROM reached JOIN links ON reached.other = links.node),
    classes AS (SELECT node, min(other) AS component FROM reached GROUP BY node)"""

EMBEDDING_CLUSTERS = f"""
    WITH RECURSIVE sound AS MATERIALIZED (
        SELECT vec_id, label, len(embedding) AS size, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id AS node, b.vec_id AS other FROM sound a JOIN sound b USING (label, size)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
    {_CLUSTERS_SQL}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
        coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN classes ON vec_id = classes.node"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS size
        FROM ({_ngrams_sql(_words("documents", "doc_id", _NON_WHITESPACE), "doc_id", 4)})
        WHERE place <= greatest(n_words - 3, 1)
        GROUP BY doc_id, phrase),
    links AS MATERIALIZED (
        SELECT a.doc_id AS node, b.doc_id AS other FROM shingles a JOIN shingles b USING (phrase)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    {_CLUSTERS_SQL}
    SELECT doc_id, coalesce(size, 0) AS n_shingles,
        coalesce(component, doc_id) AS component_id, doc_id = component_id AS kept
    FROM documents
    LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
    LEFT JOIN classes ON doc_id = node"""

BENCHMARK_OVERLAP = f"""
    WITH phrases AS MATERIALIZED (
        {_ngrams_sql(_words("documents", "doc_id", _ALPHANUMERIC), "doc_id", 13)}),
    windows AS (
        SELECT item_id::VARCHAR AS item, word, phrase, least(n_words, 13) AS size
        FROM ({_ngrams_sql(_words("benchmark", "item_id", _ALPHANUMERIC), "item_id", 13)})
        WHERE place <= greatest(n_words - 12, 1)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS hit
        FROM phrases JOIN windows USING (word) WHERE starts_with(phrases.phrase, windows.phrase))
    SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT hit) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= any_value(n_words) AS contaminated
    FROM documents
    LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM phrases) USING (doc_id)
    LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    captures AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
        NULL::VARCHAR AS problem
    FROM captures"""
