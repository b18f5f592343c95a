"""Language, toxicity, language model, page text and licences on small texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lurelake.llm import ngram_lm
from lurelake.llm.html_text import extract_text, main_text
from lurelake.llm.language import identify_languages, learn_languages
from lurelake.llm.license_templates import (
    APACHE_HEADER,
    BSD_DISCLAIMER,
    BSD_NO_ENDORSEMENT,
    BSD_TEXT,
    ISC_DISCLAIMER,
    ISC_TEXT,
    MIT_TEXT,
    UNLICENSE_REST,
    UNLICENSE_TEXT,
)
from lurelake.llm.licenses import aligned, find_licenses
from lurelake.llm.toxicity import learn_lexicon, score_toxicity, without_toxic

WORDS = {
    "de": "der hund und die katze schlafen heute nicht weil sie noch einen großen knochen suchen".split(),
    "en": "the dog and a cat are not sleeping today because they still search for that large bone".split(),
}
DOCS = "doc_id long, text string"


def sentence(rng, lang, n=30):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    labelled = [(sentence(rng, lang), lang) for lang in WORDS for _ in range(40)] + [(None, "de"), ("text", None), ("", "en")]
    model = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    docs = [(k, sentence(rng, "de" if k % 2 else "en")) for k in range(40)] + [(90, None), (91, ""), (92, "12 + 3 !"), (93, sentence(rng, "de", 40_000))]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(docs, DOCS), model).collect()}
    assert [found[k]["lang_pred"] for k in range(40)] == ["en", "de"] * 20
    assert [found[k]["lang_pred"] for k in (90, 91, 92, 93)] == ["und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_languages_without_labelled_texts(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r["lang_pred"] for r in identify_languages(spark.createDataFrame([(1, "hello")], DOCS), model).collect()] == ["und"]


@pytest.fixture(scope="module")
def lexicon(spark):
    # "grobian" is this test's made-up insult.
    rng = random.Random(3)
    calm = [(sentence(rng, "en"), 0) for _ in range(200)]
    rude = [(f"{sentence(rng, 'en', 12)} grobian {sentence(rng, 'en', 12)}", 1) for _ in range(60)]
    return learn_lexicon(spark.createDataFrame([*calm, *rude, (None, 1), ("x", None)], "text string, toxic int"))


def test_toxicity_sees_through_disguise(spark, lexicon):
    docs = [(1, "you grobian are a dog"), (2, "you GR0BIAN are a dog"), (3, "you grоbiаn are a dog"), (4, "the dog and a cat"), (5, None), (6, "")]
    found = {r["doc_id"]: r["score"] >= 0.5 for r in score_toxicity(spark.createDataFrame(docs, DOCS), lexicon).collect()}
    assert found == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_without_toxic_keeps_clean_rows_whole(spark, lexicon):
    rows = [(1, "you grobian are a dog", "s"), (None, "the dog", None), (2, None, "a"), (2, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert sorted(without_toxic(docs, lexicon).collect(), key=str) == sorted(docs.where("doc_id is null or doc_id = 2").collect(), key=str)
    assert without_toxic(docs.limit(0), lexicon).count() == 0


def test_language_model_is_a_distribution_and_beats_single_words(spark):
    rng = random.Random(5)
    chain = {w: rng.sample(WORDS["en"], 2) for w in WORDS["en"]}

    def text():
        words = [rng.choice(WORDS["en"])]
        while len(words) < 40:
            words.append(rng.choice(chain[words[-1]]))
        return " ".join(words)

    model = ngram_lm.train(spark.createDataFrame([(text(),) for _ in range(200)] + [(None,), ("",)], "text string"))
    held_out = [(k, text()) for k in range(20)] + [(50, None), (51, ""), (52, "Never seen")]
    found = {r["doc_id"]: r for r in ngram_lm.score(spark.createDataFrame(held_out, DOCS), model).collect()}
    # The probabilities of all texts "w" and their ends cannot exceed 1 in sum.
    single = ngram_lm.score(spark.createDataFrame(list(enumerate(sorted(set(WORDS["en"])))), DOCS), model).collect()
    model.remove()
    assert model.tokens == 200 * 41 + 2
    assert all(found[k]["score"] > found[k]["base_score"] for k in range(20))
    assert found[50]["score"] == found[51]["score"] < 0 and found[50]["n_tokens"] == 1
    assert (found[52]["n_tokens"], found[52]["n_known"]) == (3, 1) and np.isfinite(found[52]["score"])
    assert sum(10 ** r["score"] for r in single) <= 1


def test_page_text_without_its_frame(spark):
    def page(k):
        body = "".join(f"<p>Report {k} part {j}   tells &amp; shows what the harbour crew found on day {k * 7 + j}.</p>" for j in range(4))
        frame = "<div class='menu'><a href='/'>Home</a><a href='/all'>All reports</a></div>"
        return f"<html><head><style>p {{}}</style></head><body>{frame}<div class='text'><h1>Day {k}</h1>{body}</div><div class='foot'>Imprint and contact</div><script>x()</script></body></html>"

    rows = [(k, f"https://harbour.example/{k}", page(k)) for k in range(12)] + [(90, None, None), (91, "https://harbour.example/x", ""), (92, None, "<p>")]
    found = {r["page_id"]: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(12):
        lines = [f"Day {k}"] + [f"Report {k} part {j} tells & shows what the harbour crew found on day {k * 7 + j}." for j in range(4)]
        assert found[k]["text"] == "\n".join(lines)
        assert found[k]["n_chars"] == len(found[k]["text"])
    assert [found[k]["text"] for k in (90, 91, 92)] == ["", "", ""]


def plain_common(a, b):
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return int(best[-1, -1])


def test_alignment_equals_the_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(50):
        a, b = rng.integers(1, 6, rng.integers(5, 20)).astype(np.uint64), rng.integers(1, 6, rng.integers(5, 30)).astype(np.uint64)
        matches, start, stop = aligned(a, b, -len(a), len(b))
        assert matches == plain_common(a, b) == plain_common(a, b[start:stop])


def test_licences_are_found_where_they_stand(spark):
    filler = "wind and water " * 30
    edited = MIT_TEXT.replace("free of charge", "at no charge").replace("associated", "related")
    texts = {
        1: f"{filler}Released under the MIT License.{filler}",
        2: "# " + APACHE_HEADER.strip().replace("\n", "\n# "),
        3: filler + edited,
        4: "Licensed under CC BY-NC 4.0. " * 3,
        5: filler,
        6: None,
        7: "",
        8: "Released under the Ocean License.",
        9: filler * 2000 + "This work is licensed under the GNU General Public License, version 3.",
    }
    docs = spark.createDataFrame(list(texts.items()), DOCS).selectExpr("*", "'x' as license", "0 as start")
    found = find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "MIT"), (2, "Apache-2.0"), (3, "MIT"), *[(4, "CC-BY-NC-4.0")] * 3, (9, "GPL-3.0")]
    assert texts[1][found[0]["start"] : found[0]["stop"]] == "Released under the MIT License"
    assert 0.9 <= found[2]["coverage"] < 1 and found[-1]["coverage"] == 1
    with pytest.raises(ValueError):
        find_licenses(docs, [("short", "too few words")])


def test_page_text_beside_the_longest_block(spark):
    def page(k):
        body = "".join(f"<p>Report {k} part {j} shows what the crew found on day {k * 7 + j}.</p>" for j in range(9))
        more = f"<div class='more'><p>Appendix {k}.</p></div>" if k % 10 == 0 else ""
        return f"<body><div class='top'>Harbour news</div><article><h1>Day {k}</h1><p>Lead {k}.</p><div class='body'>{body}</div></article>{more}<div class='foot'>Imprint</div></body>"

    rows = [(k, f"https://harbour.example/{k}", page(k)) for k in range(40)]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        k, lines = r["page_id"], r["text"].split("\n")
        assert lines[:2] == [f"Day {k}", f"Lead {k}."] and lines[11:] == ([f"Appendix {k}."] if k % 10 == 0 else [])


def test_languages_with_thousands_of_letters(spark):
    # Made-up languages: each has letters of its own, far more than there are symbols.
    rng = random.Random(8)
    text = lambda k, n: "".join(chr(0x4E00 + 700 * k + rng.randrange(700)) for _ in range(n))
    labelled = [(text(k, 250), f"l{k}") for k in range(4) for _ in range(60)] + [(sentence(rng, "en"), "en") for _ in range(200)]
    model = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    docs = spark.createDataFrame([(k, text(k % 4, 12)) for k in range(80)], DOCS)
    assert [r["lang_pred"] for r in identify_languages(docs, model).orderBy("doc_id").collect()] == [f"l{k % 4}" for k in range(80)]


@pytest.mark.parametrize(("letters", "gap", "insult"), [("бгджзилпфцчшщ", " ", "жлобище"), ("अकखगघचजटडतदनपबमयरल", " ", "गधापन"), ("天地人大小上下左右山水火木金土日月", "", "笨蛋")])
def test_toxicity_in_other_scripts(spark, letters, gap, insult):
    # Texts of random letters, made up for this test; some hold a mild insult.
    rng = random.Random(7)
    calm = lambda: gap.join("".join(rng.choice(letters) for _ in range(5)) for _ in range(12))
    rude = lambda: gap.join((calm(), insult, calm()))
    learned = learn_lexicon(spark.createDataFrame([(calm(), 0) for _ in range(200)] + [(rude(), 1) for _ in range(60)], "text string, toxic int"))
    docs = spark.createDataFrame([(k, rude() if k % 2 else calm()) for k in range(20)], DOCS)
    assert [r["score"] >= 0.5 for r in score_toxicity(docs, learned).orderBy("doc_id").collect()] == [False, True] * 10


@pytest.mark.parametrize(("name", "whole", "opening"), [("ISC", ISC_TEXT + ISC_DISCLAIMER, ISC_TEXT), ("BSD-3-Clause", BSD_TEXT + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER, BSD_TEXT + BSD_NO_ENDORSEMENT), ("Unlicense", UNLICENSE_TEXT + UNLICENSE_REST, UNLICENSE_TEXT)])
def test_licences_are_covered_to_their_end(spark, name, whole, opening):
    first, second = find_licenses(spark.createDataFrame([(1, f"Mine. {whole} End."), (2, opening)], DOCS)).orderBy("doc_id").collect()
    assert (first["license"], first["coverage"], second["license"]) == (name, 1, name)
    assert first["stop"] - first["start"] >= len(whole.strip()) - 2 and second["coverage"] < 0.6


def test_creative_commons_by_full_name(spark):
    text = "This work is under a Creative Commons Attribution-NonCommercial 4.0 International License, see below."
    found = find_licenses(spark.createDataFrame([(1, text)], DOCS)).collect()
    assert [(r["license"], r["coverage"], text[r["start"] : r["stop"]]) for r in found] == [("CC-BY-NC-4.0", 1, text[21:-12])]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ('<div class="content has-sidebar"><p>The harbour opens.</p></div><div class="sidebar">More</div>', ["The harbour opens."]),
        ('<article><p title="5" tall">One.</p><p title=\'a > b\'>Two.</p></article>', ["One.", "Two."]),
        ("<article><p>Sources:</p><ul><li><a>First report</a><li><a>Second report</a><li><a>Third report</a></ul></article>", ["Sources:", "First report", "Second report", "Third report"]),
        ('<div class="site-header">Harbour News</div><div class="post-header"><h1>Open</h1></div><div class="post"><p>Ships came.</p></div>', ["Open", "Ships came."]),
        ('<div class="sidebar-right"><main><p>Text.</p></main><aside>More</aside></div>', ["Text."]),
        ("<b>" * 1200 + "Deep.", ["Deep."]),
        ("<div>" * 100_000 + "Deeper." + "</div>" * 100_000 + "<p>After.</p>", ["Deeper.", "After."]),
        ("<article><p a='never closed>One.</p></article>", []),
    ],
)
def test_page_layouts(page, lines):
    assert main_text(page, None).split("\n") == (lines or [""])


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_inside_a_long_run(spark):
    def page(k):
        lines = [f"<p>Made-up line {n} of report {k}.</p>" for n in range(30)]
        lines[12] = "<p>Become a member of the harbour club.</p>"
        return f"<html><body><div class='text'>{''.join(lines)}</div></body></html>"

    rows = [(k, f"https://harbour.example/{k}", page(k)) for k in range(12)]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r["text"].split("\n") == [f"Made-up line {n} of report {r['page_id']}." for n in range(30) if n != 12]
