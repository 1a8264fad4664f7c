"""DuckDB SQL for the word count and stop word queries."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    FRAGMENT_CTES,
    FREQ_RANK,
    POSITION_CTES,
    unlisted,
    tokenize_sql,
)

WORD_COUNTS = f"WITH {CORPUS_CTES} SELECT word, freq FROM counts"

LEGACY_WORD_COUNTS = f"""
WITH {FRAGMENT_CTES}
SELECT fragment AS word, count(*) AS freq FROM fragments
WHERE regexp_full_match(fragment, '[A-z]+') GROUP BY fragment"""

UNION_CORPORA_COUNTS = f"""
WITH texts AS (SELECT text, true AS is_line FROM corpus_lines UNION ALL SELECT text, false FROM documents)
SELECT word, count(*) FILTER (is_line) AS lines_freq, count(*) FILTER (NOT is_line) AS documents_freq,
       count(*) AS freq, count(*) > 4000 AS is_stop_word
FROM (SELECT is_line, unnest({tokenize_sql("lower(text)")}) AS word FROM texts) GROUP BY word"""

TOP_STOP_WORDS = f"""
WITH {CORPUS_CTES}
SELECT {FREQ_RANK} AS place, word, freq FROM counts WHERE freq > 4000 AND {unlisted("skip_list")} QUALIFY place <= 10"""

STOP_LIST_AUDIT = f"""
WITH {CORPUS_CTES},
listed AS (SELECT entry AS word, count(*) AS n_listed FROM stop_list WHERE entry IS NOT NULL GROUP BY entry)
SELECT word AS entry, coalesce(n_listed, 0) AS n_listed, coalesce(freq, 0) AS freq,
       CASE WHEN NOT regexp_full_match(word, '[a-z]+') THEN 'unusable'
            WHEN listed.n_listed IS NULL THEN 'missing'
            WHEN counts.freq IS NULL THEN 'unused'
            WHEN counts.freq <= 4000 THEN 'rare'
            ELSE 'confirmed' END AS finding
FROM listed FULL JOIN counts USING (word) WHERE listed.n_listed > 0 OR counts.freq > 4000"""

STOP_WORD_THRESHOLD_SWEEP = f"""
WITH {CORPUS_CTES},
stats AS (SELECT word, count(*) AS freq, count(DISTINCT doc) AS n_docs FROM tokens GROUP BY word),
thresholds AS (SELECT unnest([250, 1000, 4000, 16000, 64000, 256000, 1024000])::BIGINT AS threshold)
SELECT threshold, (SELECT count(*) FROM stats) - count(word) AS n_stop_words, count(word) AS n_words,
       coalesce(sum(freq), 0)::BIGINT AS n_tokens, coalesce(sum(n_docs), 0)::BIGINT AS n_postings,
       coalesce(max(n_docs), 0) AS longest_list
FROM thresholds LEFT JOIN stats ON freq <= threshold GROUP BY threshold"""

FOLDER_STOP_WORDS = f"""
WITH {CORPUS_CTES},
folders AS (SELECT folder, count(DISTINCT doc) AS folder_files FROM corpus_lines GROUP BY folder)
SELECT folder, word, count(DISTINCT doc) AS n_files, count(DISTINCT doc) / folder_files AS file_share, count(*) AS freq
FROM tokens JOIN folders USING (folder) GROUP BY folder, word, folder_files HAVING 2 * n_files > folder_files"""

RELATIVE_STOP_WORDS = f"""
WITH RECURSIVE {CORPUS_CTES},
steps(round_no, remaining_tokens) AS (
  SELECT 1::BIGINT, sum(freq)::BIGINT FROM counts
  UNION ALL
  SELECT round_no + 1, sum(freq)::BIGINT FROM steps JOIN counts ON 500 * freq <= remaining_tokens
  GROUP BY round_no, remaining_tokens HAVING sum(freq) < remaining_tokens)
SELECT word, freq, min(round_no) AS round_no, max(remaining_tokens) AS remaining_tokens
FROM counts JOIN steps ON 500 * freq > remaining_tokens GROUP BY word, freq"""

_COPIED_TEXT_CTES = f"""{POSITION_CTES},
windows AS (
  SELECT *, list(word) OVER (PARTITION BY folder, doc ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
  FROM positions),
flagged AS (
  SELECT folder, doc, word_no, word, len(run) = 20 AND rank() OVER (PARTITION BY run ORDER BY doc, folder) > 1 AS opens
  FROM windows),
copies AS (
  SELECT *, bool_or(opens) OVER (PARTITION BY folder, doc ORDER BY word_no ROWS 19 PRECEDING) AS is_copy
  FROM flagged)"""

STOP_WORD_INFLATION = f"""
WITH {_COPIED_TEXT_CTES}
SELECT word, count(*) AS freq, count(*) FILTER (is_copy) AS n_copied, freq - n_copied AS own_freq,
       freq > 4000 AND own_freq <= 4000 AS false_stop_word
FROM copies GROUP BY word HAVING n_copied > 0"""

COPIED_PASSAGES = f"""
WITH {_COPIED_TEXT_CTES},
islands AS (
  SELECT *, word_no - row_number() OVER (PARTITION BY folder, doc ORDER BY word_no) AS island FROM copies WHERE is_copy)
SELECT folder, doc, min(word_no) AS first_word_no, count(*) AS n_words FROM islands GROUP BY folder, doc, island"""

INDEX_WITHOUT_COPIED_PASSAGES = f"""
WITH {_COPIED_TEXT_CTES},
own AS (
  SELECT word, doc, count(*) AS tf FROM copies WHERE NOT is_copy
  GROUP BY word, doc QUALIFY sum(count(*)) OVER (PARTITION BY word) <= 4000)
SELECT dense_rank() OVER (ORDER BY word) AS word_id, word, doc, tf FROM own"""
