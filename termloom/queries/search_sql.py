"""DuckDB SQL for the search queries."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    POSITION_CTES,
    POSTING_LIST_AGG,
    SEARCH_CTES,
    WORD_CHARACTER,
    WORD_ID,
    unlisted,
    utc_date_sql,
    tokenize_sql,
)

LOOKUP_WORDS = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
entries AS (
  SELECT word, {WORD_ID} AS word_id, count(*) AS n_docs, {POSTING_LIST_AGG} AS postings FROM postings GROUP BY word)
SELECT word, CASE WHEN NOT {unlisted("stop_list")} THEN 'stop' WHEN word_id IS NULL THEN 'absent' ELSE 'found' END
         AS status, word_id, n_docs, postings
FROM (SELECT DISTINCT word FROM search_words) LEFT JOIN entries USING (word)"""

BOOLEAN_SEARCH = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
banned AS (SELECT search_id, unnest({tokenize_sql("lower(excluded_terms)")}) AS word FROM saved_searches),
matches AS (
  SELECT search_id, doc, sum(tf)::BIGINT AS n_hits FROM required JOIN postings USING (word)
  GROUP BY search_id, doc, n_required HAVING count(*) = n_required)
SELECT * FROM matches ANTI JOIN (SELECT search_id, doc FROM banned JOIN postings USING (word)) USING (search_id, doc)"""

SEARCH_POSTING_BLOCKS = f"""
SELECT search_id, doc_no, doc, n_hits FROM ({BOOLEAN_SEARCH})
JOIN (WITH {CORPUS_CTES} SELECT doc, row_number() OVER (ORDER BY doc) AS doc_no FROM postings GROUP BY doc) USING (doc)"""

SEARCH_AS_OF = f"""
WITH {SEARCH_CTES},
banned AS (SELECT search_id, unnest({tokenize_sql("lower(excluded_terms)")}) AS word FROM saved_searches),
moments AS (SELECT DISTINCT to_timestamp(epoch({utc_date_sql("changed_at")} + 1)) AS as_of FROM doc_revisions),
standing AS (
  SELECT as_of, doc, arg_max(revision_id, (changed_at, revision_id)) AS revision_id
  FROM moments JOIN doc_revisions ON epoch_us(changed_at) <= epoch_us(as_of) GROUP BY ALL),
revision_tokens AS (
  SELECT revision_id, unnest({tokenize_sql("lower(body)")}) AS word
  FROM (SELECT DISTINCT revision_id, body FROM doc_revisions WHERE NOT deleted)),
postings AS (SELECT revision_id, word, count(*) AS tf FROM revision_tokens WHERE {unlisted("stop_list")} GROUP BY ALL),
matches AS (
  SELECT search_id, revision_id, sum(tf)::BIGINT AS n_hits FROM required JOIN postings USING (word)
  GROUP BY search_id, revision_id, n_required HAVING count(*) = n_required)
SELECT search_id, as_of, doc, n_hits FROM matches JOIN standing USING (revision_id)
ANTI JOIN (SELECT search_id, revision_id FROM banned JOIN postings USING (word)) USING (search_id, revision_id)"""

WILDCARD_SEARCH = f"""
WITH {CORPUS_CTES},
sides AS (
  SELECT search_id, true AS wanted, terms FROM wildcard_searches
  UNION ALL SELECT search_id, false, excluded_terms FROM wildcard_searches),
typed AS (SELECT search_id, wanted, unnest(regexp_extract_all(lower(terms), '[{WORD_CHARACTER}*]+')) AS run FROM sides),
patterns AS (
  SELECT DISTINCT search_id, wanted,
         if(contains(run, '*') OR run IN (SELECT word FROM word_stats), replace(run, '*', '%'), run || '%') AS pattern
  FROM typed WHERE regexp_full_match(run, '[a-z*]+') AND (contains(run, '*') OR {unlisted("stop_list", "run")})),
hits AS (SELECT * FROM patterns JOIN word_stats ON word LIKE pattern JOIN postings USING (word)),
complete AS (
  SELECT search_id, doc FROM hits GROUP BY search_id, doc HAVING bool_and(wanted)
     AND count(DISTINCT pattern) = (SELECT count(*) FROM patterns WHERE wanted AND search_id = hits.search_id))
SELECT search_id, doc, count(*) AS n_words, sum(tf)::BIGINT AS n_hits
FROM (SELECT DISTINCT search_id, doc, word, tf FROM hits) JOIN complete USING (search_id, doc) GROUP BY ALL"""

BM25_SCORES = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
lengths AS (
  SELECT doc, sum(tf) AS length, count(*) OVER () AS n, avg(sum(tf)) OVER () AS mean FROM postings GROUP BY doc)
SELECT search_id, doc,
       sum(ln(1 + (n - n_docs + 0.5) / (n_docs + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS score
FROM required JOIN postings USING (word) JOIN word_stats USING (word) JOIN lengths USING (doc) GROUP BY ALL"""

RANKED_SEARCH = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc) AS place, doc, score
FROM ({BM25_SCORES}) QUALIFY place <= 10"""

RANKED_SEARCH_POSTING_BLOCKS = f"""
SELECT search_id, place, doc_no, doc, score FROM ({RANKED_SEARCH})
JOIN (WITH {CORPUS_CTES} SELECT doc, row_number() OVER (ORDER BY doc) AS doc_no FROM postings GROUP BY doc) USING (doc)"""

PHRASE_SEARCH = f"""
WITH {POSITION_CTES},
phrases AS (SELECT search_id, {tokenize_sql("lower(terms)")} AS words FROM saved_searches WHERE len(words) > 1),
slots AS (SELECT search_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS slot FROM phrases),
hits AS (
  SELECT search_id, folder, doc, min(byte_offset) AS byte_offset FROM slots JOIN positions USING (word)
  GROUP BY search_id, folder, doc, n, word_no - slot HAVING count(*) = n)
SELECT search_id, folder, doc, count(*) AS n_hits, min(byte_offset) AS first_offset FROM hits GROUP BY ALL"""

PROXIMITY_SEARCH = f"""
WITH {POSITION_CTES}, {SEARCH_CTES},
hits AS MATERIALIZED (
  SELECT search_id, n_required, folder, doc, word, word_no FROM required JOIN positions USING (word)),
starts AS (SELECT search_id, folder, doc, word_no AS start, word_no + unnest(range(20)) AS word_no FROM hits),
reaches AS (
  SELECT search_id, n_required, folder, doc, start, word, min(word_no) - start + 1 AS reach
  FROM starts JOIN hits USING (search_id, folder, doc, word_no)
  GROUP BY search_id, n_required, folder, doc, start, word),
runs AS (
  SELECT search_id, doc, max(reach) AS span FROM reaches
  GROUP BY search_id, n_required, folder, doc, start HAVING count(*) = n_required)
SELECT search_id, doc, min(span) AS span FROM runs
WHERE search_id IN (SELECT search_id FROM required WHERE n_required > 1) GROUP BY ALL"""

KEYWORD_IN_CONTEXT = f"""
WITH {POSITION_CTES},
sought AS (SELECT search_id, {tokenize_sql("lower(terms)")} AS words FROM saved_searches WHERE len(words) = 1),
contexts AS (
  SELECT *, string_agg(word, ' ') OVER (line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS left_words,
            string_agg(word, ' ') OVER (line ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS right_words
  FROM line_places WINDOW line AS (PARTITION BY folder, doc, byte_offset ORDER BY place))
SELECT search_id, folder, doc, byte_offset, place AS word_no,
       coalesce(left_words, '') AS left_words, coalesce(right_words, '') AS right_words
FROM sought JOIN contexts ON word = words[1]"""

SPELLING_SUGGESTIONS = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
unknown AS (SELECT DISTINCT word AS typed FROM search_words ANTI JOIN counts USING (word)),
near AS (
  SELECT typed, word AS suggestion, levenshtein(typed, word) AS distance, freq
  FROM unknown JOIN counts ON abs(length(typed) - length(word)) <= 2 WHERE distance <= 2)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY distance, freq DESC, suggestion) AS place,
       suggestion, distance, freq
FROM near QUALIFY place <= 3"""
