"""DuckDB SQL equivalents of the whole-document word counts and indexes."""

from termloom.queries.common_sql import (
    DOC_LIST_AGG,
    DOCUMENT_CTES,
    LINE_SIZE,
    FREQ_RANK,
    POSTING_LIST_AGG,
    WORD_ID,
    tokenize_sql,
)

WHOLE_DOCUMENT_COUNTS = f"WITH {DOCUMENT_CTES} SELECT word, count(*) AS freq FROM document_tokens GROUP BY word"

WHOLE_DOCUMENT_TOP_WORDS = f"""
SELECT {FREQ_RANK} AS place, word, freq FROM ({WHOLE_DOCUMENT_COUNTS}) WHERE freq > 4000 QUALIFY place <= 10"""

COMBINED_COUNTS = f"""
WITH texts AS (SELECT text FROM corpus_lines UNION ALL SELECT text FROM documents)
SELECT word, count(*) AS freq FROM (SELECT unnest({tokenize_sql("lower(text)")}) AS word FROM texts) GROUP BY word"""

WHOLE_DOCUMENT_SIZES = rf"""
WITH lines AS (
  SELECT doc_id::VARCHAR AS doc,
         unnest(coalesce(regexp_split_to_array(regexp_replace(text, '(\r\n?|\n)$', ''), '\r\n?|\n'), [NULL])) AS text
  FROM documents)
SELECT doc, sum({LINE_SIZE})::BIGINT AS n_fragments FROM lines GROUP BY doc"""

WHOLE_DOCUMENT_POSTINGS = (
    f"WITH {DOCUMENT_CTES} SELECT word, doc, tf FROM document_postings"
)

EXPORT_RANKED_COUNTS = WHOLE_DOCUMENT_COUNTS

EXPORT_DOCUMENT_INDEX = f"""
WITH {DOCUMENT_CTES}
SELECT {WORD_ID} AS word_id, word, count(*) AS n_docs, {DOC_LIST_AGG} AS docs
FROM document_postings GROUP BY word HAVING sum(tf) <= 4000"""

EXPORT_FREQUENCY_INDEX = f"""
WITH {DOCUMENT_CTES} SELECT word, {POSTING_LIST_AGG} AS postings FROM document_postings GROUP BY word HAVING sum(tf) <= 4000"""
