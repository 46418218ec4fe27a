"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

NEAREST_BY_INNER_PRODUCT = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM captures
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 3])) AS words FROM pieces
), totals AS (
    SELECT lang, count(*) AS n FROM starts GROUP BY lang
), counts AS (
    SELECT lang, words[:size] AS part, count(*) AS a
    FROM starts, range(1, 5) sizes(size)
    WHERE size <= len(words)
    GROUP BY ALL
    HAVING a >= 30
), cuts AS (
    SELECT *, unnest(range(1, len(part))) AS k FROM counts
), weakest AS (
    SELECT c.lang, array_to_string(c.part, ' ') AS phrase, c.a, x.a AS l, y.a AS r,
        (2000000 * c.a::HUGEINT // (x.a + y.a))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.part = c.part[:k]
    JOIN counts y ON y.lang = c.lang AND y.part = c.part[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.part ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest w JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM weakest longer
    WHERE longer.lang = w.lang AND longer.phrase <> w.phrase AND 100 * longer.a >= 80 * w.a
        AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' ')
)
QUALIFY rank <= 2000
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings
), norms AS (
    SELECT doc_id, 50 + 50 * sum(tf) * docs // terms AS m FROM postings, corpus GROUP BY doc_id, docs, terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, docs
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
