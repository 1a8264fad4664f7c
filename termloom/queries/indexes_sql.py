"""DuckDB SQL for the index storage formats."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    DOC_LIST_AGG,
    DOCUMENT_CTES,
    POSITION_CTES,
    POSTING_LIST_AGG,
    WHITE_SPACE,
    WORD_ID,
    unlisted,
)

TERM_FREQUENCIES = f"WITH {CORPUS_CTES} SELECT word, doc, tf FROM postings"

INDEX_DOCUMENTS_TABLE = f"""
WITH {DOCUMENT_CTES}
SELECT {WORD_ID} AS word_id, word, {POSTING_LIST_AGG} AS postings
FROM document_postings GROUP BY word HAVING sum(tf) <= 4000"""

EXPORT_INDEX_TEXT = f"""
WITH {CORPUS_CTES}
SELECT word, word || chr(9) || {DOC_LIST_AGG} || ' ' || {WORD_ID} AS line
FROM postings WHERE NOT regexp_matches(doc, '[{WHITE_SPACE}]') GROUP BY word"""

RELOAD_INDEX_TEXT = f"""
WITH {DOCUMENT_CTES}
SELECT dense_rank() OVER (ORDER BY word) AS word_id, word, doc, tf FROM document_postings"""

POSTING_BLOCKS = f"""
WITH {CORPUS_CTES},
placed AS (
  SELECT word, tf, dense_rank() OVER (ORDER BY doc) AS doc_no,
         (row_number() OVER (PARTITION BY word ORDER BY doc) - 1) // 128 AS block_no
  FROM postings),
gaps AS (
  SELECT *, coalesce(doc_no - lag(doc_no) OVER (PARTITION BY word, block_no ORDER BY doc_no), 0) AS gap FROM placed)
SELECT word, block_no, count(*) AS n_docs, min(doc_no) AS first_doc_no, max(doc_no) AS last_doc_no,
       max(tf) AS max_tf, string_agg(gap || ':' || tf, ' ' ORDER BY doc_no) AS entries
FROM gaps GROUP BY word, block_no"""

SHARD_INDEX = f"""
WITH {CORPUS_CTES},
sharded AS (
  SELECT *, (16 * (sum(n_docs) OVER (ORDER BY word) - n_docs) // sum(n_docs) OVER ())::BIGINT AS shard FROM word_stats)
SELECT shard, min(word) AS first_word, max(word) AS last_word, count(*) AS n_words,
       sum(n_docs)::BIGINT AS n_postings, sum(freq)::BIGINT AS n_tokens
FROM sharded GROUP BY shard"""

FORWARD_INDEX = f"""
WITH {CORPUS_CTES},
numbered AS (SELECT doc, tf, dense_rank() OVER (ORDER BY word) AS word_id FROM postings)
SELECT doc, count(tf) AS n_words, coalesce(sum(tf), 0)::BIGINT AS n_tokens,
       coalesce(string_agg(word_id || ':' || tf, ' ' ORDER BY word_id), '') AS entries
FROM (SELECT DISTINCT doc FROM corpus_lines) LEFT JOIN numbered USING (doc) GROUP BY doc"""

POSITIONAL_INDEX = f"""
WITH {POSITION_CTES} SELECT word, folder, doc, word_no, byte_offset FROM positions WHERE {unlisted("stop_list")}"""
