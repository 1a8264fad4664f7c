"""DuckDB SQL equivalents of the vocabulary reports."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    FREQ_RANK,
    SEARCH_CTES,
    WORD_ID,
    unlisted,
    utc_date_sql,
    tokenize_sql,
)

_WORD_POSITIONS = f"""
line_words AS (SELECT row_number() OVER () AS line, {tokenize_sql("lower(text)")} AS words FROM corpus_lines),
places AS MATERIALIZED (
  SELECT * FROM (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM line_words)
  WHERE {unlisted("stop_list")})"""

WORD_DICTIONARY = f"""
WITH {CORPUS_CTES}
SELECT {WORD_ID} AS word_id, word, freq, n_docs, ln((SELECT count(DISTINCT doc) FROM postings) / n_docs) AS idf
FROM word_stats"""

CASE_VARIANTS = f"""
WITH spellings AS (
  SELECT spelling, count(*) AS uses FROM (SELECT unnest({tokenize_sql("text")}) AS spelling FROM corpus_lines) GROUP BY 1)
SELECT lower(spelling) AS word, count(*) AS n_spellings, sum(uses)::BIGINT AS freq,
       first(spelling ORDER BY uses DESC, spelling) AS usual, max(uses) AS usual_freq
FROM spellings GROUP BY word HAVING n_spellings > 1"""

VOCABULARY_COVERAGE = f"""
WITH {CORPUS_CTES}
SELECT {FREQ_RANK} AS place, word, freq, (sum(freq) OVER (ORDER BY freq DESC, word))::BIGINT AS running_freq,
       running_freq / sum(freq) OVER () AS coverage
FROM counts"""

VOCABULARY_GROWTH = f"""
WITH {CORPUS_CTES},
days AS (SELECT DISTINCT {utc_date_sql("arrived_at")} AS arrived_on FROM corpus_lines),
dated AS (SELECT word, doc, {utc_date_sql("arrived_at")} AS day FROM indexed),
token_days AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
word_days AS (SELECT min(day) AS day FROM dated GROUP BY word),
posting_days AS (SELECT min(day) AS day FROM dated GROUP BY word, doc)
SELECT arrived_on,
       (SELECT count(*) FROM word_days WHERE day = arrived_on) AS n_new_words,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM token_days WHERE day <= arrived_on) AS total_tokens,
       (SELECT count(*) FROM word_days WHERE day <= arrived_on) AS total_words,
       (SELECT count(*) FROM posting_days WHERE day <= arrived_on) AS total_postings
FROM days"""

PREFIX_COMPLETION = f"""
WITH {CORPUS_CTES},
prefixes AS (SELECT DISTINCT left(word, unnest([1, 2, 3, 4])) AS prefix, word, n_docs FROM word_stats)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY n_docs DESC, word) AS place, word, n_docs
FROM prefixes QUALIFY place <= 5"""

SPELLING_FAMILIES = f"""
WITH RECURSIVE {CORPUS_CTES},
long_words AS MATERIALIZED (SELECT * FROM counts WHERE length(word) >= 5),
shortened AS MATERIALIZED (
  SELECT word, freq, word[:place - 1] || word[place + 1:] AS variant
  FROM (SELECT *, unnest(range(1, length(word) + 2)) AS place FROM long_words)),
parents AS MATERIALIZED (
  SELECT own.word, first(other.word ORDER BY other.freq DESC, other.word) AS parent
  FROM (SELECT DISTINCT * FROM shortened) own JOIN (SELECT DISTINCT * FROM shortened) other USING (variant)
  WHERE other.freq > own.freq AND if(own.word = other.word, 0, levenshtein(own.word, other.word)) = 1
  GROUP BY own.word),
descent(word, head_word, depth) AS (
  SELECT word, word, 0::BIGINT FROM long_words ANTI JOIN parents USING (word)
  UNION ALL
  SELECT parents.word, head_word, depth + 1 FROM descent JOIN parents ON parent = descent.word)
SELECT word, freq, parent, head_word, depth FROM long_words JOIN descent USING (word) LEFT JOIN parents USING (word)"""

COLLOCATIONS = f"""
WITH {_WORD_POSITIONS},
pairs AS (
  SELECT a.word AS first_word, b.word AS second_word, count(*) AS freq
  FROM places a JOIN places b ON a.line = b.line AND a.place + 1 = b.place GROUP BY ALL)
SELECT *, log2(freq * sum(freq) OVER ()
               / (sum(freq) OVER (PARTITION BY first_word) * sum(freq) OVER (PARTITION BY second_word))) AS pmi
FROM pairs QUALIFY freq >= 5"""

WORD_COOCCURRENCE = f"""
WITH {_WORD_POSITIONS},
around AS (SELECT line, word, place + unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS place FROM places),
met AS (
  SELECT a.word, b.word AS neighbour, count(*) AS freq
  FROM around a JOIN places b USING (line, place) WHERE a.word <> b.word GROUP BY ALL)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY freq DESC, neighbour) AS place, neighbour, freq,
       freq / sum(freq) OVER (PARTITION BY word) AS share
FROM met QUALIFY place <= 10"""

DISTINCTIVE_WORDS_BY_FOLDER = f"""
WITH {CORPUS_CTES},
tallies AS (
  SELECT folder, word, freq, (sum(freq) OVER (PARTITION BY word) - freq)::BIGINT AS other_freq,
         sum(freq) OVER (PARTITION BY folder) AS size, sum(freq) OVER () - size AS other_size
  FROM (SELECT folder, word, count(*) AS freq FROM tokens GROUP BY ALL)),
scored AS (
  SELECT *, (freq + other_freq) / (size + other_size) AS rate,
         2 * (freq * ln(freq / (size * rate))
              + if(other_freq = 0, 0, other_freq * ln(other_freq / (other_size * rate)))) AS keyness
  FROM tallies WHERE freq * other_size > other_freq * size)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY round(keyness, 6) DESC, word) AS place,
       word, freq, other_freq, keyness
FROM scored QUALIFY place <= 25"""

TRENDING_WORDS = f"""
WITH {CORPUS_CTES},
weekly AS (
  SELECT date_trunc('week', {utc_date_sql("written_at")})::DATE AS week_start, word, count(*) AS freq
  FROM indexed WHERE written_at IS NOT NULL GROUP BY ALL),
sizes AS (SELECT week_start, sum(freq) AS size FROM weekly GROUP BY week_start),
lifted AS (
  SELECT now.*, coalesce(past.freq, 0) AS previous_freq,
         (now.freq + 1) * past_week.size / ((previous_freq + 1) * this_week.size) AS lift
  FROM weekly now
  JOIN sizes this_week ON this_week.week_start = now.week_start
  JOIN sizes past_week ON past_week.week_start = now.week_start - 7
  LEFT JOIN weekly past ON past.week_start = now.week_start - 7 AND past.word = now.word
  WHERE now.freq >= 5)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY round(lift, 9) DESC, word) AS place,
       word, freq, previous_freq, lift
FROM lifted QUALIFY place <= 10"""

COMPACT_DICTIONARY = f"""
WITH {CORPUS_CTES},
numbered AS (SELECT word, {WORD_ID} AS word_id, lag(word, 1, '') OVER (ORDER BY word) AS previous FROM word_stats),
coded AS (
  SELECT *, (word_id - 1) // 32 AS block_no,
         if(word_id % 32 = 1, 0, len(list_filter(range(1, length(word)), lambda n: word[:n] = previous[:n]))) AS shared
  FROM numbered)
SELECT block_no, min(word_id) AS first_id, min(word) AS first_word, count(*) AS n_words,
       string_agg(shared || ':' || word[shared + 1:], chr(9) ORDER BY word_id) AS entries
FROM coded GROUP BY block_no"""

BROWSE_DICTIONARY = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
numbered AS (SELECT word, {WORD_ID} AS word_id FROM word_stats),
nearby AS (
  SELECT word AS sought, word_id + unnest(range(-2, 3)) AS word_id FROM numbered SEMI JOIN search_words USING (word))
SELECT sought, word_id, word FROM nearby JOIN numbered USING (word_id)"""
