"""Expected results of the incremental updates, fully recomputed in DuckDB SQL."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    REVISION_CTES,
    WORD_ID,
    unlisted,
    utc_date_sql,
    tokenize_sql,
)

UPSERT_FREQUENCY_INDEX = f"""
WITH {CORPUS_CTES}, {REVISION_CTES}
SELECT word, doc, count(*) AS tf FROM revised_tokens WHERE {unlisted("stop_list")} GROUP BY ALL"""

REFRESH_SEARCH_INDEX = rf"""
WITH {REVISION_CTES},
bodies AS (SELECT doc, regexp_extract_all(body, '[^\r\n]*(?:\r\n|\r|\n|$)') AS parts FROM latest WHERE NOT deleted),
lines AS (
  SELECT DISTINCT folder, doc, byte_offset, text FROM corpus_lines WHERE doc NOT IN (SELECT doc FROM latest)
  UNION ALL
  SELECT '', doc, (sum(strlen(text)) OVER (PARTITION BY doc ORDER BY line_no) - strlen(text))::BIGINT, text
  FROM (SELECT doc, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no FROM bodies)),
places AS (
  SELECT folder, doc, byte_offset, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM (SELECT *, {tokenize_sql("lower(text)")} AS words FROM lines)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY folder, doc ORDER BY byte_offset, place) AS word_no FROM places),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY word, doc) AS tf, count(DISTINCT doc) OVER (PARTITION BY word) AS n_docs,
         count(*) OVER (PARTITION BY doc) AS length, count(DISTINCT doc) OVER () AS n, count(*) OVER () AS n_tokens
  FROM numbered WHERE {unlisted("stop_list")})
SELECT word, folder, doc, word_no, byte_offset, tf,
       ln(1 + (n - n_docs + 0.5) / (n_docs + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / (n_tokens / n)))
         AS weight
FROM counted"""

REVISION_CHURN = f"""
WITH {CORPUS_CTES}
SELECT word, count(*) - count(before.tf) AS n_gained, count(*) - count(after.tf) AS n_lost,
       count(before.tf + after.tf) AS n_recounted,
       sum(coalesce(after.tf, 0) - coalesce(before.tf, 0))::BIGINT AS freq_change
FROM postings AS before FULL JOIN ({UPSERT_FREQUENCY_INDEX}) AS after USING (word, doc)
WHERE before.tf IS DISTINCT FROM after.tf GROUP BY word"""

REFRESH_STOP_WORDS = f"""
WITH {CORPUS_CTES}, {REVISION_CTES},
revised_counts AS (SELECT word, count(*) AS freq FROM revised_tokens GROUP BY word)
SELECT word, coalesce(counts.freq, 0) AS freq_before, coalesce(revised_counts.freq, 0) AS freq_after,
       CASE WHEN freq_before <= 4000 THEN 'added' WHEN freq_after <= 4000 THEN 'dropped' ELSE 'kept' END AS status
FROM counts FULL JOIN revised_counts USING (word) WHERE greatest(freq_before, freq_after) > 4000"""

EXTEND_WORD_DICTIONARY = f"""
WITH {CORPUS_CTES},
debuts AS (
  SELECT word, date_trunc('month', min({utc_date_sql("arrived_at")}))::DATE AS first_month FROM indexed GROUP BY word)
SELECT row_number() OVER (ORDER BY first_month, word) AS word_id, word, first_month FROM debuts"""

REMAP_WORD_IDS = f"""
WITH {CORPUS_CTES}, {REVISION_CTES},
old_ids AS (SELECT word, {WORD_ID} AS old_id FROM word_stats),
new_ids AS (SELECT word, {WORD_ID} AS new_id FROM revised_tokens WHERE {unlisted("stop_list")} GROUP BY word)
SELECT word, old_id, new_id FROM old_ids FULL JOIN new_ids USING (word)"""

POSTING_HISTORY = f"""
WITH steps AS (
  SELECT *, row_number() OVER history AS step, lead(changed_at) OVER history AS next_change
  FROM (SELECT DISTINCT * FROM doc_revisions) WINDOW history AS (PARTITION BY doc ORDER BY changed_at, revision_id)),
postings AS (
  SELECT word, doc, step, count(*) AS tf
  FROM (SELECT doc, step, unnest({tokenize_sql("lower(body)")}) AS word FROM steps WHERE NOT deleted)
  WHERE {unlisted("stop_list")} GROUP BY ALL),
islands AS (SELECT *, step - row_number() OVER (PARTITION BY word, doc, tf ORDER BY step) AS island FROM postings),
stretches AS (
  SELECT word, doc, tf, min(step) AS first_step, max(step) AS last_step FROM islands GROUP BY 1, 2, 3, island)
SELECT word, stretches.doc, opening.revision_id AS from_revision, tf,
       opening.changed_at AS valid_from, closing.next_change AS valid_to
FROM stretches
JOIN steps opening ON opening.doc = stretches.doc AND opening.step = first_step
JOIN steps closing ON closing.doc = stretches.doc AND closing.step = last_step"""

VERIFY_STORED_INDEX = f"""
WITH {CORPUS_CTES}, {REVISION_CTES},
unrevised AS (
  SELECT DISTINCT folder, doc, byte_offset, text FROM corpus_lines WHERE doc NOT IN (SELECT doc FROM latest)),
present_tokens AS (
  SELECT doc, unnest({tokenize_sql("lower(text)")}) AS word FROM unrevised UNION ALL SELECT doc, word FROM latest_tokens),
present AS (SELECT word, doc, count(*) AS tf FROM present_tokens WHERE {unlisted("stop_list")} GROUP BY ALL)
SELECT word, doc, coalesce(postings.tf, 0) AS stored_tf, coalesce(present.tf, 0) AS corpus_tf,
       CASE WHEN stored_tf = 0 THEN 'missing' WHEN corpus_tf = 0 THEN 'extra' ELSE 'miscounted' END AS finding
FROM postings FULL JOIN present USING (word, doc) WHERE stored_tf <> corpus_tf"""

APPLY_STOP_LIST_CHANGE = f"""
WITH {CORPUS_CTES}
SELECT dense_rank() OVER (ORDER BY word) AS word_id, word, doc, tf, NOT {unlisted("stop_list")} AS restored
FROM uncommon_postings"""
