"""Shared expressions and CTEs for the DuckDB queries. They favour readability over performance."""

WORD_CHARACTER = r"\p{L}\p{Nd}\p{Mn}_"
WHITE_SPACE = r" \t\n\v\f\r"

POSTING_LIST_AGG = "string_agg(doc || ' #' || tf, ', ' ORDER BY doc)"
DOC_LIST_AGG = "string_agg(doc, ' ' ORDER BY doc)"
WORD_ID = "row_number() OVER (ORDER BY word)"
FREQ_RANK = "row_number() OVER (ORDER BY freq DESC, word)"

LINE_SIZE = f"""if(text IS NULL, 0, greatest(1,
  len(regexp_extract_all(text, '[{WORD_CHARACTER}]+'))
  + len(regexp_extract_all(text, '[{WHITE_SPACE}][{WORD_CHARACTER}]'))
  + len(regexp_extract_all(text, '[^{WORD_CHARACTER}{WHITE_SPACE}][^{WORD_CHARACTER}]*'))
  + regexp_matches(text, '^[{WHITE_SPACE}]+[{WORD_CHARACTER}]')::INT))"""


def tokenize_sql(text_expr: str) -> str:
    """Return a SQL expression that tokenizes ``text_expr`` into a list of words."""
    raw_tokens = f"regexp_extract_all({text_expr}, '[{WORD_CHARACTER}]+')"
    return f"list_filter({raw_tokens}, lambda run: regexp_full_match(run, '[A-Za-z]+'))"


def unlisted(table: str, column: str = "word") -> str:
    """Return a SQL predicate that is true when ``column`` is not in the word list ``table``."""
    return f"{column} NOT IN (SELECT entry FROM {table} WHERE entry IS NOT NULL)"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of ``timestamp_expr``."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


# Common table expressions. DuckDB evaluates only those that a query references.
CORPUS_CTES = f"""
tokens AS (SELECT * EXCLUDE (text), unnest({tokenize_sql("lower(text)")}) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS freq FROM tokens GROUP BY word),
indexed AS (SELECT * FROM tokens WHERE {unlisted("stop_list")}),
postings AS (SELECT word, doc, count(*) AS tf FROM indexed GROUP BY word, doc),
word_stats AS (SELECT word, sum(tf)::BIGINT AS freq, count(*) AS n_docs FROM postings GROUP BY word),
uncommon_postings AS (
  SELECT word, doc, count(*) AS tf FROM tokens
  WHERE word IN (SELECT word FROM counts WHERE freq <= 4000) GROUP BY word, doc)"""

DOCUMENT_CTES = f"""
document_tokens AS (SELECT doc_id::VARCHAR AS doc, unnest({tokenize_sql("lower(text)")}) AS word FROM documents),
document_postings AS (SELECT word, doc, count(*) AS tf FROM document_tokens GROUP BY word, doc)"""

SEARCH_CTES = f"""
search_words AS (SELECT DISTINCT search_id, unnest({tokenize_sql("lower(terms)")}) AS word FROM saved_searches),
required AS (
  SELECT *, count(*) OVER (PARTITION BY search_id) AS n_required FROM search_words WHERE {unlisted("stop_list")})"""

POSITION_CTES = f"""
distinct_lines AS (SELECT DISTINCT folder, doc, byte_offset, {tokenize_sql("lower(text)")} AS words FROM corpus_lines),
line_places AS (
  SELECT folder, doc, byte_offset, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM distinct_lines),
positions AS (
  SELECT *, row_number() OVER (PARTITION BY folder, doc ORDER BY byte_offset, place) AS word_no FROM line_places)"""

FRAGMENT_CTES = f"""
cut_lines AS (
  SELECT doc, regexp_extract_all(lower(text), '[{WORD_CHARACTER}]+|[^{WORD_CHARACTER}]+') AS runs FROM corpus_lines),
runs AS (SELECT doc, unnest(runs) AS run, generate_subscripts(runs, 1) AS place, len(runs) AS n_runs FROM cut_lines),
left_trimmed AS (SELECT * REPLACE (if(place = 1, run, regexp_replace(run, '^[{WHITE_SPACE}]+', '')) AS run) FROM runs),
fragments AS (
  SELECT doc, if(place = n_runs, run, regexp_replace(run, '[{WHITE_SPACE}]+$', '')) AS fragment
  FROM left_trimmed WHERE fragment <> '')"""

REVISION_CTES = f"""
latest AS (
  SELECT * FROM doc_revisions
  QUALIFY row_number() OVER (PARTITION BY doc ORDER BY changed_at DESC, revision_id DESC) = 1),
latest_tokens AS (SELECT doc, revision_id, unnest({tokenize_sql("lower(body)")}) AS word FROM latest WHERE NOT deleted),
revised_tokens AS (
  SELECT doc, word FROM tokens WHERE doc NOT IN (SELECT doc FROM latest)
  UNION ALL SELECT doc, word FROM latest_tokens)"""

_SAVED_CTES_TEMPLATE = r"""
saved_counts AS (
  SELECT run_id, line_no, split_part(line, chr(9), 1) AS word, try_cast(split_part(line, chr(9), 2) AS BIGINT) AS freq
  FROM saved_count_lines WHERE regexp_full_match(line, '[^\t]+\t[0-9]{1,12}')),
index_items AS (
  SELECT *, list_filter(string_split(split_part(line, chr(9), 2), ' '), lambda item: item <> '') AS items
  FROM saved_index_lines WHERE regexp_full_match(line, '[^\t]+\t[^\t]*')),
saved_docs AS (
  SELECT DISTINCT run_id, line_no, split_part(line, chr(9), 1) AS word,
         unnest(items[:len(items) - numbered::INT]) AS doc, if(numbered, try_cast(items[-1] AS BIGINT), NULL) AS word_id
  FROM index_items WHERE NOT numbered OR regexp_full_match(items[-1], '[0-9]{1,12}')),
frequency_items AS (
  SELECT *, list_filter(list_transform(%s, lambda item: trim(item, ' ')), lambda item: item <> '') AS items
  FROM saved_frequency_lines WHERE regexp_full_match(line, '[^\t]+\t[^\t]*')),
frequency_lines AS (
  SELECT run_id, line_no, split_part(line, chr(9), 1) AS word, items[:len(items) - numbered::INT] AS entries,
         if(numbered, try_cast(items[-1] AS BIGINT), NULL) AS word_id
  FROM frequency_items
  WHERE len(entries) > 0 AND (NOT numbered OR regexp_full_match(items[-1], '[0-9]{1,12}'))
    AND list_bool_and(list_transform(entries, lambda item: regexp_full_match(item, '(?s).+ #[0-9]{1,12}')))),
saved_postings AS (
  SELECT run_id, line_no, word, word_id, regexp_replace(entry, ' #[0-9]+$', '') AS doc,
         regexp_extract(entry, '[0-9]+$')::BIGINT AS tf
  FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry FROM frequency_lines))"""

SAVED_CTES = _SAVED_CTES_TEMPLATE % "string_split(split_part(line, chr(9), 2), ',')"

# Variant that allows commas in document names: a comma is a delimiter only after a token of just digits and '#'.
SAVED_WITH_COMMAS_CTES = _SAVED_CTES_TEMPLATE % r"""list_transform(
  regexp_extract_all(split_part(line, chr(9), 2), '[ ,]*((?:.*? )??[0-9#]+ *,|.*)', 1),
  lambda item: regexp_replace(item, '((^| )[0-9#]+) *,$', '\1'))"""
