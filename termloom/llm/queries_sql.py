"""DuckDB reference implementations of the training-data queries expressible in SQL, favouring clarity over speed."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
         unnest(list_transform(range(1, greatest(len(words) - 1, 2)), lambda first: words[first:first + 2])) AS shingle
  FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
  SELECT one.doc_id, other.doc_id AS other_id FROM sized AS one JOIN sized AS other USING (shingle)
  GROUP BY one.doc_id, other_id, one.size, other.size HAVING 10 * count(*) >= 9 * (one.size + other.size - count(*))),
reached AS (
  SELECT doc_id, doc_id AS origin FROM documents UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(origin) AS component_id
FROM reached GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
  SELECT item_id,
         unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda first: words[first:first + 9])) AS run
  FROM items WHERE len(words) > 0),
runs AS (
  SELECT doc_id, generate_subscripts(words, 1) AS start,
         unnest(list_transform(range(1, len(words) + 1), lambda first: words[first:first + width - 1])) AS run
  FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width FROM texts)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
  WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))),
scores AS (
  SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
  FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""
