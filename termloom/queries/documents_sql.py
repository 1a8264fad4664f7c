"""DuckDB SQL for the document-level queries."""

from termloom.queries.common_sql import CORPUS_CTES


def _keyword_ctes(postings_table: str) -> str:
    return f"""
weights AS (
  SELECT *, tf * ln((SELECT count(DISTINCT doc) FROM {postings_table}) / count(*) OVER (PARTITION BY word)) AS weight
  FROM {postings_table}),
keywords AS (
  SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(weight, 9) DESC, word) AS place, word, tf, weight
  FROM weights WHERE weight > 0 QUALIFY place <= 10)"""


DOCUMENT_VOCABULARY = f"""
WITH {CORPUS_CTES}
SELECT doc, coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       count(*) FILTER (tf = 1) AS n_once, count(*) FILTER (n_docs = 1) AS n_exclusive
FROM (SELECT DISTINCT doc FROM corpus_lines) LEFT JOIN postings USING (doc) LEFT JOIN word_stats USING (word)
GROUP BY doc"""

DOCUMENT_KEYWORDS = (
    f"WITH {CORPUS_CTES}, {_keyword_ctes('postings')} SELECT * FROM keywords"
)

RELATED_DOCUMENTS = f"""
WITH {CORPUS_CTES}, {_keyword_ctes("uncommon_postings")},
unit AS (SELECT doc, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc)) AS weight FROM keywords),
pairs AS (
  SELECT a.doc, b.doc AS related_doc, sum(a.weight * b.weight) AS similarity
  FROM unit a JOIN unit b ON a.word = b.word AND a.doc <> b.doc GROUP BY ALL)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(similarity, 9) DESC, related_doc) AS place,
       related_doc, similarity
FROM pairs QUALIFY place <= 5"""

DOCUMENT_FAMILIES = f"""
WITH RECURSIVE {CORPUS_CTES},
users AS MATERIALIZED (SELECT word, doc FROM postings JOIN word_stats USING (word) WHERE n_docs <= 5 AND tf >= 3),
links AS MATERIALIZED (SELECT DISTINCT a.doc AS here, b.doc AS there FROM users a JOIN users b USING (word)),
reached(doc, member) AS (
  SELECT DISTINCT doc, doc FROM corpus_lines
  UNION
  SELECT doc, there FROM reached JOIN links ON member = here)
SELECT doc, min(member) AS family, count(*) AS family_size FROM reached GROUP BY doc"""
