"""DuckDB SQL equivalents of the file, line, fragment and token reports."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    FRAGMENT_CTES,
    LINE_SIZE,
    WORD_CHARACTER,
)

CHECK_INPUT_FILES = """
WITH received AS (
  SELECT folder, doc, count(DISTINCT byte_offset) AS n_lines, count(*) - count(DISTINCT byte_offset) AS n_repeats,
         count(DISTINCT byte_offset) FILTER (text IS NULL) AS n_unreadable,
         max(byte_offset) + arg_max(coalesce(strlen(text), 0), byte_offset) AS last_end
  FROM corpus_lines GROUP BY folder, doc)
SELECT folder, doc, coalesce(n_lines, 0) AS n_lines, coalesce(n_repeats, 0) AS n_repeats,
       coalesce(n_unreadable, 0) AS n_unreadable,
       CASE WHEN doc[1] IN ('_', '.') THEN 'hidden'
            WHEN size_bytes IS NULL THEN 'unlisted'
            WHEN last_end IS NULL THEN if(size_bytes = 0, 'empty', 'missing')
            WHEN size_bytes > last_end + 2 THEN 'short'
            ELSE 'ok' END AS status
FROM received FULL JOIN corpus_files USING (folder, doc)"""

SPLIT_DOCUMENTS_INTO_LINES = r"""
WITH bodies AS (
  SELECT DISTINCT revision_id, doc, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS pieces
  FROM doc_revisions WHERE NOT deleted),
pieces AS (SELECT revision_id, doc, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS piece FROM bodies)
SELECT revision_id, doc, line_no,
       (sum(strlen(piece)) OVER (PARTITION BY revision_id ORDER BY line_no) - strlen(piece))::BIGINT AS byte_offset,
       regexp_replace(piece, '[\r\n]+', '') AS text
FROM pieces"""

FRAGMENT_COUNTS = f"""
WITH {FRAGMENT_CTES}
SELECT fragment, count(*) AS freq, regexp_full_match(fragment, '[a-z]+') AS is_word FROM fragments GROUP BY fragment"""

DROPPED_TOKENS_REPORT = rf"""
WITH counts AS (
  SELECT folder, token, count(*) AS freq
  FROM (SELECT folder, unnest(regexp_extract_all(lower(text), '[{WORD_CHARACTER}]+')) AS token FROM corpus_lines)
  GROUP BY folder, token)
SELECT folder,
       CASE WHEN regexp_full_match(token, '[a-z]+') THEN 'kept'
            WHEN regexp_full_match(token, '\p{{Nd}}+') THEN 'number'
            WHEN regexp_matches(token, '\p{{Nd}}') THEN 'digit'
            WHEN contains(token, '_') THEN 'underscore'
            ELSE 'non_ascii' END AS kind,
       sum(freq)::BIGINT AS n_tokens, count(*) AS n_distinct, first(token ORDER BY freq DESC, token) AS commonest
FROM counts GROUP BY folder, kind"""

DOCUMENT_SIZES = f"SELECT doc, sum({LINE_SIZE})::BIGINT AS n_fragments FROM corpus_lines GROUP BY doc"

CORPUS_STATS = f"""
WITH {CORPUS_CTES}
SELECT count(DISTINCT doc) AS n_docs, count(*) AS n_lines,
       (SELECT count(*) FROM indexed) AS n_tokens, (SELECT count(*) FROM word_stats) AS n_words
FROM corpus_lines"""
