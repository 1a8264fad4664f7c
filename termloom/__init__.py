"""Text indexing on Spark: word counts, stop words and inverted indexes.

The core operators are exported here. Search, reports and estimates are in ``termloom.operators``,
end-to-end jobs in ``termloom.plans`` and ``termloom.streaming``, and trained models in ``termloom.models``.
"""

from termloom.operators.counts import (
    frequent_words,
    merge_counts,
    rank_by_frequency,
    sort_by_word,
    top_words,
    word_count,
)
from termloom.operators.index import (
    assign_word_ids,
    build_frequency_index,
    build_inverted_index,
    build_postings,
    frequency_index,
    inverted_index,
    merge_index_entries,
    term_frequency,
)
from termloom.operators.layouts import format_frequency_index, format_index
from termloom.operators.stats import corpus_stats, doc_sizes
from termloom.operators.stopwords import discover_stopwords
from termloom.operators.tokens import (
    fold_case,
    keep_words,
    split_fragments,
    tokenize,
    union_corpora,
)
from termloom.operators.word_lists import remove_stopwords, skip_words
from termloom.sources.results import (
    read_counts,
    read_index,
    read_table,
    read_word_list,
    write_counts,
    write_doc_sizes,
    write_frequency_index,
    write_index,
    write_word_list,
)
from termloom.sources.text_files import read_corpus

__all__ = [
    "assign_word_ids",
    "build_frequency_index",
    "build_inverted_index",
    "build_postings",
    "corpus_stats",
    "discover_stopwords",
    "doc_sizes",
    "fold_case",
    "format_frequency_index",
    "format_index",
    "frequency_index",
    "frequent_words",
    "inverted_index",
    "keep_words",
    "merge_counts",
    "merge_index_entries",
    "rank_by_frequency",
    "read_corpus",
    "read_counts",
    "read_index",
    "read_table",
    "read_word_list",
    "remove_stopwords",
    "skip_words",
    "sort_by_word",
    "split_fragments",
    "term_frequency",
    "tokenize",
    "top_words",
    "union_corpora",
    "word_count",
    "write_counts",
    "write_doc_sizes",
    "write_frequency_index",
    "write_index",
    "write_word_list",
]
