"""Reference DuckDB SQL implementations of the corpus queries that can be expressed in SQL.

These straightforward queries run against views named ``documents``, ``benchmark`` and ``labelled``
(embeddings with labels), and serve as an independent check of the Spark plans.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = f"list_transform({_WORDS}, lambda word: translate(word, {_LOWER}))"

KEPT_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER}) AS key
    FROM numbered),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM marked GROUP BY doc_id
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWER_WORDS}, chr(10))) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM words)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark),
words AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts),
item_words AS (SELECT *, least(len(words), 5) AS width FROM words WHERE item_id IS NOT NULL),
sized AS (
    SELECT * FROM item_words
    UNION ALL SELECT * FROM words, (SELECT DISTINCT width FROM item_words) WHERE item_id IS NULL),
shingles AS (
    SELECT DISTINCT doc_id, item_id, array_to_string(words[start:start + width - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM sized WHERE width > 0)),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS n_shingles
    FROM shingles WHERE item_id IS NOT NULL)
SELECT doc_id, items.item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, n_shingles HAVING 100 * count(*) >= 80 * n_shingles
"""

HARD_NEGATIVES_SQL = """
WITH pool AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM labelled
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike, coalesce(list_sum(
        list_transform(list_zip(a.vector, b.vector), lambda xy: xy[1] * xy[2])), 0)::BIGINT AS score
    FROM pool a JOIN pool b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""
