import math
import random
from collections import Counter

from termloom.operators import keywords
from termloom.operators.ordering import top_per_group
from tests.support import sorted_rows, table


def test_top_keywords_are_exact_with_most_postings_pruned_before_ranking(
    spark, monkeypatch
):
    rng, ranked_row_counts = random.Random(0), []
    doc_lengths = [1, 2, 3, 5, *[80] * 36]
    word_doc_pairs = [
        (word, doc)
        for doc, length in enumerate(doc_lengths)
        for word in rng.sample(range(200), length)
    ]
    postings = [(word, doc, int(rng.paretovariate(2))) for word, doc in word_doc_pairs]
    doc_freqs = Counter(word for word, _ in word_doc_pairs)
    by_tfidf = sorted(
        (-round(tf * math.log(len(doc_lengths) / doc_freqs[word]), 9), word, doc)
        for word, doc, tf in postings
    )
    top_words = [
        [word for _, word, posting_doc in by_tfidf if posting_doc == doc][:2]
        for doc in range(len(doc_lengths))
    ]

    def spy_top_per_group(df, *args):
        ranked_row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(keywords, "top_per_group", spy_top_per_group)
    keywords_df = keywords.top_keywords(
        table(spark, "word long, doc long, tf long", postings), k=2
    )
    expected = [
        (doc, rank, word)
        for doc, words in enumerate(top_words)
        for rank, word in enumerate(words, 1)
    ]
    assert sorted_rows(keywords_df.select("doc", "place", "word")) == expected
    assert sum(ranked_row_counts) < len(postings) / 4
