"""Schemas and readers for a text collection's Parquet tables, which are stored under one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from termloom.sources import files
from termloom.sources.balance import rebalance_table_scan
from termloom.sources.parquet import read_parquet

SCHEMAS = {
    "corpus_lines": (
        "doc string, folder string, byte_offset long, text string, written_at timestamp, arrived_at timestamp"
    ),
    "corpus_files": "doc string, folder string, size_bytes long, modified_at timestamp",
    "documents": "doc_id long, text string",
    "doc_revisions": (
        "revision_id long, doc string, deleted boolean, body string, changed_at timestamp, arrived_at timestamp"
    ),
    "doc_subjects": "doc string, subject string, held_out boolean",
    "saved_count_lines": "run_id long, line_no long, line string",
    "saved_index_lines": "run_id long, line_no long, numbered boolean, line string",
    "saved_frequency_lines": "run_id long, line_no long, numbered boolean, line string",
    "saved_searches": "search_id long, terms string, excluded_terms string",
    "wildcard_searches": "search_id long, terms string, excluded_terms string",
    "stop_list": "line_no long, entry string",
    "skip_list": "line_no long, entry string",
}


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet``, either a file or a directory, with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. With ``spread``, rebalance it if it is too small to use all cores."""
        df = read_parquet(self.spark, SCHEMAS[name], files.literal(self.path(name)))
        return rebalance_table_scan(df) if spread else df

    def fingerprint(self, *names: str) -> str:
        """Hash the paths, sizes and modification times of the tables' files without reading their contents."""
        paths = [files.literal(self.path(name)) for name in names]
        file_listing = self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        )
        return (
            file_listing.agg(
                F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
            ).first()[0]
            or ""
        )

    def lines(self) -> DataFrame:
        """Read the corpus with one row per line."""
        return self.read("corpus_lines", spread=True)

    def documents(self) -> DataFrame:
        """Read the corpus with one row per document, using its ID as the document name."""
        return self.read("documents", spread=True).select(
            col("doc_id").cast("string").alias("doc"), "text"
        )

    def searches(self) -> DataFrame:
        """Read the saved searches."""
        return self.read("saved_searches")

    def stop_list(self) -> DataFrame:
        """Read the manually maintained stop words as a word list."""
        return self._word_list("stop_list")

    def skip_list(self) -> DataFrame:
        """Read the user-defined words to exclude from counts as a word list."""
        return self._word_list("skip_list")

    def _word_list(self, name: str) -> DataFrame:
        return (
            self.read(name)
            .select(col("entry").alias("word"))
            .filter(col("word").isNotNull())
        )
