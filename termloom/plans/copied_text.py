"""Job that detects passages copied between text files and computes stop words with the copies excluded."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from termloom.functions.numbers import total
from termloom.operators.counts import STOP_WORD_THRESHOLD, frequent_words
from termloom.operators.index import frequency_index
from termloom.operators.passages import MIN_PASSAGE_WORDS, CopiedTextDetector, inflation
from termloom.operators.word_lists import remove_stopwords
from termloom.plans.indexing import INDEX
from termloom.plans.text_input import TOTALS, TextInput, TextOptions
from termloom.sources.publishing import publishing
from termloom.sources.results import write_frequency_index, write_table, write_word_list
from termloom.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

# Output subdirectories.
PASSAGES = "passages"
INFLATION = "inflation"


def run_copied_text(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    stop_list: str,
    min_words: int = MIN_PASSAGE_WORDS,
    threshold: int = STOP_WORD_THRESHOLD,
    recursive: bool = False,
    with_index: bool = False,
) -> dict[str, int]:
    """Detect passages duplicated from earlier text files, and compute stop words from the deduplicated text.

    Creates the directory ``output`` with ``passages``, the ``inflation`` of each copied word's count, and ``totals``,
    which are also logged and returned. Overwrites the file ``stop_list`` with the words that occur more than
    ``threshold`` times in the deduplicated text. With ``with_index``, also writes ``index``, the numbered frequency
    index of the deduplicated text without those stop words.
    """
    source = TextInput(
        spark, inputs, TextOptions(recursive=recursive), stop_list, [output]
    )
    with temporary_tables(spark), publishing(spark, output) as staging:
        detector = CopiedTextDetector(source.files.placed_lines(), min_words)
        counts = materialize(detector.counts())
        write_table(detector.passages(), staging / PASSAGES)
        write_table(inflation(counts, threshold), staging / INFLATION)
        totals = counts.agg(
            total("freq").alias("n_tokens"), total("n_copied").alias("n_copied")
        )
        totals = write_table(totals, staging / TOTALS).first().asDict()
        deduplicated_counts = counts.select("word", col("own_freq").alias("freq"))
        stopwords = frequent_words(deduplicated_counts, threshold)
        if with_index:
            index = frequency_index(
                remove_stopwords(detector.own_postings(), stopwords), numbered=True
            )
            write_frequency_index(index, staging / INDEX, presorted=True)
        write_word_list(stopwords, staging.place_of(stop_list))
    log.info("Totals: %s", totals)
    return totals
