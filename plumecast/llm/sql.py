"""DuckDB queries for the results that can be expressed in SQL. They read views named after the input tables."""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, length(text) AS code_points, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents WHERE doc_id IS NOT NULL)
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalized
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, q.vector AS query, c.vec_id,
           coalesce(list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(CASE WHEN len(words) < 200 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed,
           EXISTS (FROM labels l WHERE l.doc_id = texts.doc_id AND l.quality = 1) AS good,
           EXISTS (FROM labels l WHERE l.doc_id = texts.doc_id AND l.toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 3, 4, 5]) AS step
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct(string_split(filter_order, ''))) = 5
), fates AS (
    SELECT *, coalesce(list_filter([1, 2, 3, 4, 5], lambda i: contains(failed, filter_order[i]))[1], 6) AS removed_at
    FROM judged, orders
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
    FROM fates, letters
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""

WORD_OCCURRENCES = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
"""

# Expects an `occurrences` relation with one `word` per row.
VARIANT_GROUPS = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT s.word, w.word FROM shortened s JOIN words w ON w.word = s.rest
    UNION SELECT w.word, s.word FROM shortened s JOIN words w ON w.word = s.rest
), formed AS (
    SELECT w.word, w.n, count(o.word) AS n_near,
           CASE WHEN max(o.n) >= 5 * w.n THEN first(o.word ORDER BY o.n DESC, o.word) END AS form,
           CASE WHEN max(o.n) >= 5 * w.n THEN max(o.n) END AS form_n
    FROM words w LEFT JOIN near ON near.word = w.word LEFT JOIN words o ON o.word = near.other
    GROUP BY w.word, w.n
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, rooted.root FROM formed JOIN rooted ON formed.form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

SPELLING_VARIANTS = (
    f"WITH occurrences AS ({WORD_OCCURRENCES}) SELECT * FROM ({VARIANT_GROUPS})"
)
