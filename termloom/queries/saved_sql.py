"""DuckDB SQL for the queries on saved counts and indexes."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    POSTING_LIST_AGG,
    SAVED_CTES,
    SAVED_WITH_COMMAS_CTES,
    WORD_ID,
    unlisted,
)

READ_SAVED_COUNTS = f"""
WITH {SAVED_CTES}
SELECT run_id, line_no, word, freq,
       CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN len(string_split(line, chr(9))) <> 2 THEN 'tabs'
            WHEN starts_with(line, chr(9)) THEN 'no_word'
            WHEN freq IS NULL THEN 'bad_count' END AS problem
FROM saved_count_lines LEFT JOIN saved_counts USING (run_id, line_no)"""

READ_SAVED_INDEX = (
    f"WITH {SAVED_CTES} SELECT run_id, line_no, word, doc, word_id FROM saved_docs"
)

READ_SAVED_FREQUENCY_INDEX = f"""
WITH {SAVED_WITH_COMMAS_CTES}
SELECT run_id, line_no, word, doc, sum(tf)::BIGINT AS tf, word_id FROM saved_postings GROUP BY ALL"""

MERGE_SAVED_COUNTS = f"""
WITH {SAVED_CTES}
SELECT word, sum(freq)::BIGINT AS freq, count(DISTINCT run_id) AS n_runs, sum(freq) > 4000 AS is_stop_word
FROM saved_counts GROUP BY word"""

MERGE_SAVED_AND_NEW_INDEX = f"""
WITH {CORPUS_CTES}, {SAVED_CTES},
combined AS (
  SELECT word, doc, tf FROM postings
  UNION ALL
  SELECT lower(word), doc, sum(tf) FROM saved_postings WHERE doc NOT IN (SELECT doc FROM corpus_lines) GROUP BY ALL)
SELECT {WORD_ID} AS word_id, word, {POSTING_LIST_AGG} AS postings
FROM combined WHERE {unlisted("stop_list")} GROUP BY word"""

AUDIT_SAVED_INDEX = f"""
WITH {SAVED_CTES},
compared AS (
  SELECT *, lag(word) OVER run AS previous_word, coalesce(lag(word_id IGNORE NULLS) OVER run, 0) AS previous_id
  FROM frequency_lines WINDOW run AS (PARTITION BY run_id ORDER BY line_no)),
splits AS (SELECT run_id, line_no, count(*) > count(DISTINCT doc) AS is_split FROM saved_postings GROUP BY ALL)
SELECT run_id, count(*) AS n_lines, count(*) - count(word) AS n_malformed,
       count(word) - count(DISTINCT word) AS n_repeated_words, count(*) FILTER (word < previous_word) AS n_unsorted,
       count(*) FILTER (is_split) AS n_split_postings, count(*) FILTER (word_id <> previous_id + 1) AS n_id_breaks,
       n_malformed + n_repeated_words + n_unsorted + n_split_postings + n_id_breaks = 0 AS sound
FROM saved_frequency_lines LEFT JOIN compared USING (run_id, line_no) LEFT JOIN splits USING (run_id, line_no)
GROUP BY run_id"""

RECONCILE_COUNTS_WITH_INDEX = f"""
WITH {SAVED_CTES},
counted AS (SELECT run_id, word, sum(freq)::BIGINT AS saved_freq FROM saved_counts GROUP BY ALL),
posted AS (SELECT run_id, word, sum(tf)::BIGINT AS index_freq FROM saved_postings GROUP BY ALL)
SELECT run_id, word, saved_freq, index_freq,
       CASE WHEN saved_freq IS NULL THEN 'uncounted'
            WHEN index_freq IS NULL THEN if(saved_freq > 4000, 'stop_word', 'unindexed')
            ELSE 'differs' END AS finding
FROM counted FULL JOIN posted USING (run_id, word) WHERE saved_freq IS DISTINCT FROM index_freq"""

COMPARE_SAVED_INDEXES = f"""
WITH {SAVED_CTES},
plain AS (SELECT run_id, word, doc FROM saved_docs),
frequency AS (SELECT run_id, word, doc FROM saved_postings)
SELECT *, 'plain' AS only_in FROM (FROM plain EXCEPT FROM frequency)
UNION ALL
SELECT *, 'frequency' FROM (FROM frequency EXCEPT FROM plain)"""
