"""Text files are split into input partitions by size."""

from termloom import read_corpus
from termloom.settings import SPLIT_BYTES
from tests.support import configured, write_files


def test_text_partition_size_is_bounded_by_split_bytes(spark, tmp_path):
    write_files(tmp_path, {"long.txt": "one two three\n" * 20_000})
    with configured(spark, {SPLIT_BYTES.key: 14_000}):
        corpus = read_corpus(spark, str(tmp_path))
    assert corpus.rdd.getNumPartitions() == 20
    assert (
        corpus.filter("doc = 'long.txt' AND text = 'one two three'").count() == 20_000
    )


def test_read_corpus_works_when_session_has_application_level_config(spark, tmp_path):
    write_files(tmp_path, {"a.txt": "one\n"})
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    assert read_corpus(session, str(tmp_path)).count() == 1
