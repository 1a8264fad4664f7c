"""Expected output of each streaming job after its final micro-batch, as DuckDB SQL batch queries."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    FREQ_RANK,
    POSITION_CTES,
    REVISION_CTES,
    SEARCH_CTES,
    unlisted,
    utc_date_sql,
)

STREAM_WORD_COUNTS = (
    f"WITH {CORPUS_CTES} SELECT word, freq FROM counts WHERE {unlisted('skip_list')}"
)

STREAM_STOP_WORDS = f"""
WITH {CORPUS_CTES},
crossings AS (
  SELECT word, {utc_date_sql("arrived_at")} AS crossed_on FROM tokens
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY arrived_at) = 4001)
SELECT {FREQ_RANK} AS place, word, freq, crossed_on FROM counts JOIN crossings USING (word)"""

STREAM_DAILY_TOP_WORDS = f"""
WITH {CORPUS_CTES},
daily AS (
  SELECT {utc_date_sql("written_at")} AS written_on, word, count(*) AS freq FROM indexed
  WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 86400000000 GROUP BY ALL)
SELECT written_on, row_number() OVER (PARTITION BY written_on ORDER BY freq DESC, word) AS place, word, freq
FROM daily QUALIFY place <= 10"""

STREAM_NEW_WORDS = f"""
WITH {CORPUS_CTES}
SELECT word, written_at AS first_written_at, doc FROM tokens WHERE written_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY written_at, doc) = 1"""

STREAM_FREQUENCY_INDEX = f"""
WITH {POSITION_CTES} SELECT word, doc, count(*) AS tf FROM line_places WHERE {unlisted("stop_list")} GROUP BY ALL"""

STREAM_REVISION_INDEX = f"""
WITH {CORPUS_CTES}, {REVISION_CTES}
SELECT word, doc, count(*) AS tf, revision_id FROM latest_tokens WHERE {unlisted("stop_list")} GROUP BY ALL"""

STREAM_SEARCH_ALERTS = f"""
WITH {CORPUS_CTES}, {SEARCH_CTES},
arrivals AS (SELECT word, doc, min(arrived_at) AS arrived_at FROM tokens GROUP BY ALL)
SELECT search_id, doc, max(arrived_at) AS matched_at FROM required JOIN arrivals USING (word)
GROUP BY search_id, doc, n_required HAVING count(*) = n_required"""
