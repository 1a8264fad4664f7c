"""DuckDB SQL equivalents of the intermediate indexing stages."""

from termloom.queries.common_sql import (
    CORPUS_CTES,
    DOC_LIST_AGG,
    FRAGMENT_CTES,
    FREQ_RANK,
    POSTING_LIST_AGG,
    WORD_ID,
    unlisted,
    tokenize_sql,
)
from termloom.settings import SEGMENT_POSTINGS


def _segmented_postings_sql(postings_table: str, agg_expr: str) -> str:
    segment_expr = f"(row_number() OVER (PARTITION BY word ORDER BY doc) - 1) // {SEGMENT_POSTINGS.default} AS segment"
    return f"SELECT word, segment, {agg_expr} AS postings FROM (SELECT *, {segment_expr} FROM {postings_table}) GROUP BY ALL"


def _append_word_ids_sql(segments_sql: str, separator: str) -> str:
    word_id_expr = "if(segment = max(segment) OVER (PARTITION BY word), dense_rank() OVER (ORDER BY word), NULL)"
    return f"SELECT word, segment, concat_ws('{separator}', postings, {word_id_expr}) AS postings FROM ({segments_sql})"


COMBINED_CORPUS = "SELECT doc, text FROM corpus_lines UNION ALL SELECT doc_id::VARCHAR, text FROM documents"

FOLDED_LINES = "SELECT doc, lower(text) AS text FROM corpus_lines"

LINE_FRAGMENTS = f"WITH {FRAGMENT_CTES} SELECT doc, fragment FROM fragments"

LEGACY_TOKENS = f"WITH {FRAGMENT_CTES} SELECT doc, fragment AS word FROM fragments WHERE regexp_full_match(word, '[A-z]+')"

ALL_TOKENS = f"WITH {CORPUS_CTES} SELECT doc, word FROM tokens"

UNSKIPPED_TOKENS = (
    f"WITH {CORPUS_CTES} SELECT doc, word FROM tokens WHERE {unlisted('skip_list')}"
)

INDEXED_TOKENS = f"WITH {CORPUS_CTES} SELECT doc, word FROM indexed"

FREQUENT_COUNTS = f"WITH {CORPUS_CTES} SELECT word, freq FROM counts WHERE freq > 4000"

RANKED_COUNTS = (
    f"WITH {CORPUS_CTES} SELECT {FREQ_RANK} AS place, word, freq FROM counts"
)

SORTED_SPELLINGS = f"""
SELECT word, count(*) AS freq FROM (SELECT unnest({tokenize_sql("text")}) AS word FROM corpus_lines)
GROUP BY word ORDER BY word"""

OWN_STOP_WORDS = f"{RANKED_COUNTS} WHERE freq > 4000"

SAVED_STOP_LIST = f"WITH {CORPUS_CTES} SELECT word FROM counts WHERE freq > 4000"

DOCUMENT_INDEX_LINES = (
    f"WITH {CORPUS_CTES} {_segmented_postings_sql('postings', DOC_LIST_AGG)}"
)

FREQUENCY_INDEX_LINES = (
    f"WITH {CORPUS_CTES} {_segmented_postings_sql('postings', POSTING_LIST_AGG)}"
)

FOLDED_INDEX_LINES = f"""
WITH spellings AS (SELECT doc, unnest({tokenize_sql("text")}) AS word FROM corpus_lines),
folded AS (SELECT lower(word) AS word, lower(doc) AS doc, count(*) AS tf FROM spellings GROUP BY 1, 2)
{_segmented_postings_sql("folded", POSTING_LIST_AGG)}"""

WORD_IDS = f"WITH {CORPUS_CTES} SELECT {WORD_ID} AS word_id, word FROM word_stats"

NUMBERED_DOCUMENT_LINES = _append_word_ids_sql(DOCUMENT_INDEX_LINES, " ")

NUMBERED_FREQUENCY_LINES = _append_word_ids_sql(FREQUENCY_INDEX_LINES, ", ")

NUMBERED_DOCUMENT_INDEX = f"""
WITH {CORPUS_CTES}
SELECT {WORD_ID} AS word_id, word, count(*) AS n_docs, {DOC_LIST_AGG} AS docs FROM uncommon_postings GROUP BY word"""

NUMBERED_FREQUENCY_INDEX = f"""
WITH {CORPUS_CTES}
SELECT {WORD_ID} AS word_id, word, count(*) AS n_docs, sum(tf)::BIGINT AS freq, {POSTING_LIST_AGG} AS postings
FROM uncommon_postings GROUP BY word"""
