"""Word segmentation tests for unspaced scripts. The words and sentences are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from termloom.queries.learning import index_unspaced_scripts
from tests.support import (
    get_data_folder,
    fetch_rows,
    read_part_file_lines,
    rows,
    run,
    table,
    write_files,
)

RNG = random.Random(0)
RUNS = [
    "".join(RNG.choices("aab\U00020000", k=length))
    for length in range(1, 9)
    for _ in range(8)
]


def test_job_indexes_spaced_and_unspaced_words(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "in/a": "cat 小猫喜欢小狗\n小狗喜欢\n小猫",
            "in/b": "喜欢小猫。小狗小猫。小狗，喜欢",
            "stop": "喜欢",
        },
    )
    assert run(tmp_path, "frequency-index @in @out --stop-list @stop --unspaced") == 0
    assert read_part_file_lines(tmp_path / "out/index_text") == [
        "cat\ta #1, 1",
        "小狗\ta #2, b #2, 2",
        "小猫\ta #2, b #2, 3",
    ]


def test_segmentation_preserves_all_han_characters_in_sample_corpus(spark):
    folder = get_data_folder("sf0.01")
    char_counts = Counter()
    for word, doc, tf in rows(index_unspaced_scripts(spark, folder)):
        char_counts.update([(doc, char) for char in word] * tf)
    expected_chars = fetch_rows(
        folder,
        r"SELECT doc, unnest(regexp_extract_all(text, '\p{Han}')) FROM corpus_lines",
    )
    assert char_counts == Counter(expected_chars) != {}
