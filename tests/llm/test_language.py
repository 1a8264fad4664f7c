"""Language identification tests. The two languages, the pages and their URLs are synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.language import (
    CALIBRATION_GRID,
    Calibration,
    TextModel,
    identify_languages,
    train_text_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    prose,
    add_conflicting_columns,
)
from tests.support import rows, table

SYLLABLES = {"de": "sch ung ei ch ü en te", "fr": "eau ou é que ai en te"}


def pages(spark, records):
    return table(spark, "url string, html string", records)


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rng = random.Random(0)
    texts = [
        (lang, prose(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    return train_text_model(
        table(
            spark, "lang string, text string", [*texts, (None, "x y z"), ("de", None)]
        )
    )


def test_context_determines_language_only_when_text_is_uninformative(
    spark, model, either_plan
):
    rng = random.Random(1)

    def make_page(lang: str, declared_lang: str) -> str:
        return f'<html class="a" LANG="{declared_lang}-CH"><p>{prose(rng, 40, SYLLABLES[lang])}'

    hosts = {
        "one.example.de": "de",
        "www.two.de": "de",
        "www.both.com": "de",
        "fr.both.com": "fr",
        "site.fr": "fr",
    }
    crawl = {
        f"https://{host}/{n}": (make_page(lang, lang), lang)
        for host, lang in hosts.items()
        for n in range(25)
    }
    crawl |= {
        "https://FR.both.com:8080/by-host": ("", "fr"),
        "https://user@www.both.com/by-host": (None, "de"),
        "https://new.site.fr/by-domain": ("<p>", "fr"),
        "https://unheard.fr/by-suffix": ("<script>schungei</script>", "fr"),
        "https://unheard.org/by-declaration": ("<html lang=fr>", "fr"),
        "https://unheard.org/by-header": (
            '<meta http-equiv="Content-Language" content="fr">',
            "fr",
        ),
        "https://site.fr/by-text": (make_page("de", "fr"), "de"),
        None: (None, "de"),
    }
    predictions = identify_languages(
        pages(spark, [(url, html) for url, (html, _) in crawl.items()]), model
    )
    predictions = {row.url: row for row in predictions.collect()}
    assert {url: row.lang for url, row in predictions.items()} == {
        url: lang for url, (_, lang) in crawl.items()
    }

    crawl_prior = (50 + 1) / (126 + 2)
    assert predictions[None].probability == pytest.approx(1 - crawl_prior)
    assert predictions["https://unheard.fr/by-suffix"].probability == pytest.approx(
        (25 + 10 * crawl_prior) / (26 + 10)
    )
    assert predictions["https://site.fr/by-text"][-2:] == ("de", "fr")
    assert predictions[None][-2:] == (None, None)


def test_posteriors_match_reference_implementation(spark, model):
    rng = random.Random(2)
    domains = {
        "www.a.co.uk": "a.co.uk",
        "a.co.uk": "a.co.uk",
        "b.co.uk": "b.co.uk",
        "x.c.de": "c.de",
        "y.c.de": "c.de",
    }
    crawl = [
        (
            host,
            rng.choice(["de", "fr", "en", None]),
            rng.choice(["ente", "teen en", "que", "ich", "enung", ""]),
        )
        for host in rng.choices(list(domains), k=40)
    ]
    likelihoods = np.exp(model.log_likelihoods(pa.array([text for *_, text in crawl])))
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * (likelihoods < 1).any(axis=1, keepdims=True)
    )

    def compute_posterior(page_index: int) -> np.ndarray:
        (host, declared_lang, _), prior = crawl[page_index], (votes.sum(axis=0) + 1) / (
            votes.sum() + 2
        )
        for group_key in (lambda hostname: hostname[-2:], domains.get, str):
            other_votes = (
                votes[[group_key(page[0]) == group_key(host) for page in crawl]].sum(
                    axis=0
                )
                - votes[page_index]
            )
            prior = (other_votes + 10 * prior) / (other_votes.sum() + 10)
        if declared_lang:
            declaration_prior = np.where(
                np.array(model.languages) == declared_lang, 0.9, 0.05
            )
            matching_votes = votes[[page[1] == declared_lang for page in crawl]]
            declared_votes = votes[[bool(page[1]) for page in crawl]]
            prior *= (matching_votes.sum(axis=0) + 10 * declaration_prior) / (
                declared_votes.sum(axis=0) + 10
            )
        return prior * likelihoods[page_index] / (prior @ likelihoods[page_index])

    records = [
        (f"//{host}/{i}", f"<html lang={lang or ''}><p>{text}")
        for i, (host, lang, text) in enumerate(crawl)
    ]
    predictions = {
        row.url: (row.lang, row.probability)
        for row in identify_languages(pages(spark, records), model).collect()
    }
    expected = [
        (model.languages[posterior.argmax()], pytest.approx(posterior.max()))
        for posterior in map(compute_posterior, range(len(crawl)))
    ]
    assert [predictions[url] for url, _ in records] == expected


def test_calibration_minimizes_held_out_loss_and_final_model_uses_all_texts(spark):
    rng = random.Random(3)
    texts = [
        (lang, prose(rng, rng.randint(1, 200), SYLLABLES[lang]))
        for lang in list(SYLLABLES) * 150
    ]
    texts = [
        (rng.choice(list(SYLLABLES)) if i % 7 == 0 else lang, text)
        for i, (lang, text) in enumerate(texts)
    ]
    held_out = [row for row in texts if zlib.crc32(row[1].encode()) % 5 == 0]
    split_model = train_text_model(
        table(
            spark,
            "lang string, text string",
            [row for row in texts if row not in held_out],
        )
    )
    raw_logits = replace(split_model, temper=Calibration(1, 0)).log_likelihoods(
        pa.array([text for _, text in held_out])
    )

    def compute_loss(calibration: Calibration) -> float:
        scales = [
            calibration.weight
            / (1 + calibration.correlation * (len(text.encode()) - 3))
            for _, text in held_out
        ]
        labels = [split_model.languages.index(lang) for lang, _ in held_out]
        return sum(
            np.logaddexp(*scale * logits) - scale * logits[label]
            for scale, logits, label in zip(scales, raw_logits, labels)
        )

    held_out_only_row = (
        "xx",
        next(
            text
            for text in map("zzz{}".format, range(99))
            if zlib.crc32(text.encode()) % 5 == 0
        ),
    )
    full_model = train_text_model(
        table(
            spark, "lang string, text string", [*texts, held_out_only_row]
        ).repartition(3)
    )
    assert full_model.temper == min(CALIBRATION_GRID, key=compute_loss) != Calibration()
    assert full_model.languages == ["de", "fr", "xx"]


def test_calibration_lets_host_prior_override_mixed_but_not_monolingual_text(
    spark, model
):
    rng = random.Random(4)
    crawl = [(f"//site.fr/{n}", prose(rng, 300, SYLLABLES["fr"])) for n in range(30)]
    crawl += [
        (
            "//site.fr/mixed",
            prose(rng, 600, SYLLABLES["de"]) + prose(rng, 500, SYLLABLES["fr"]),
        )
    ]
    crawl += [("//site.fr/clear", prose(rng, 300, SYLLABLES["de"]))]
    for calibration, expected_mixed_lang in (
        (Calibration(), "de"),
        (Calibration(correlation=1 / 8), "fr"),
    ):
        predictions = dict(
            rows(
                identify_languages(
                    pages(spark, crawl), replace(model, temper=calibration)
                ).select("url", "lang")
            )
        )
        assert (predictions["//site.fr/mixed"], predictions["//site.fr/clear"]) == (
            expected_mixed_lang,
            "de",
        )


def test_assigns_language_to_every_edge_case_row(spark, model):
    edge_case_pages = pages(spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    result = identify_languages(
        add_conflicting_columns(
            edge_case_pages.union(edge_case_pages), "lang", "prior"
        ),
        model,
    )
    predictions = rows(result.select("lang", "probability"))
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        lang in SYLLABLES and 0.5 <= probability <= 1
        for lang, probability in predictions
    )
    assert_conflicting_columns_preserved(result)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(
    spark, model
):
    blank_pages = pages(spark, [(None, None)])
    assert rows(
        identify_languages(blank_pages, model).select("lang", "probability")
    ) == [("de", 0.5)]
    untrained_model = train_text_model(table(spark, "lang string, text string", []))
    assert rows(identify_languages(blank_pages, untrained_model).select("lang")) == [
        ("und",)
    ]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_text_model(
            table(spark, "lang string, text string", zip("abc", "xyz")), max_languages=2
        )
