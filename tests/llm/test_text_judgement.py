"""Quality, toxicity, licences, mixing and page text on small made-up texts."""

from __future__ import annotations

import random

import pytest
from odd_rows import ODD_TEXTS, documents
from pyspark.sql import functions as F

from cohortflow.llm.licenses import TEMPLATES, license_notices
from cohortflow.llm.mixing import document_rates, fit_mixture, mixed
from cohortflow.llm.pages import main_text, page_texts
from cohortflow.llm.quality import COUNTS, document_quality, keep_good, repeat_words, text_counts
from cohortflow.llm.toxicity import document_toxicity

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("aeioulmnrst", k=RNG.randrange(2, 9))) for _ in range(800)]


def prose(count: int, words: list[str] = WORDS) -> str:
    return " ".join(RNG.choices(words, k=count)) + "."


def test_repeat_words_equals_comparing_all_windows():
    for _ in range(300):
        words = RNG.choices("ab", k=RNG.randrange(40))
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert repeat_words(words) == len(covered)


def test_counts_of_a_text():
    counts = dict(zip(COUNTS, text_counts("a #b\na #b\n \n \nc\xa0d é")))
    assert [counts[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")] == [6, 10, 2, 1]


def test_junk_is_told_from_prose(spark):
    good = [prose(RNG.randrange(40, 300)) for _ in range(120)]
    junk = [" ".join(w.upper() + "!! ##" for w in RNG.choices(WORDS, k=80)) for _ in range(30)]
    docs = documents(spark, ODD_TEXTS + good + junk)
    start = len(ODD_TEXTS)
    labels = spark.createDataFrame([(start + n, int(n < 120)) for n in range(0, 150, 2)] + [(start, None), (9999, 1), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in document_quality(docs, labels).collect()}
    assert not any(found[n].kept for n in range(start))
    held_out = range(1, 150, 2)
    assert sum(found[start + n].kept == (n < 120) for n in held_out) >= 0.95 * len(held_out)
    kept = keep_good(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {n for n, r in found.items() if r.kept} and kept.columns == docs.columns
    only_limits = {r.doc_id for r in keep_good(docs, labels.limit(0)).collect()}
    assert only_limits == {n for n, r in found.items() if not r.base_failed}


def test_toxic_texts_are_found_among_unlabelled_ones(spark):
    # the insults are invented words
    texts = [prose(60) + (" " + prose(4, ["grumpf", "snorkler", "blarg", "fnordish"]) if n % 6 == 0 else "") for n in range(1800)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(n, int(n % 6 == 0)) for n in range(1800) if n // 6 % 2 == 0] + [(9, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in document_toxicity(docs, labels, F.col("doc_id") % 5 != 1).collect()}
    held_out = [n for n in range(1800) if n % 5 == 1]
    assert sum(found[n].predicted == (n % 6 == 0) for n in held_out) >= 0.97 * len(held_out)
    assert all(found[1800 + n].predicted == 0 for n in range(len(ODD_TEXTS)))
    unlearned = document_toxicity(docs, labels.limit(0), F.lit(True))
    assert unlearned.agg(F.max("predicted")).first()[0] == 0


def test_notices_match_their_licence_only(spark):
    notices = [f"{prose(30)}\n{notice.upper()}\n{prose(9)}" for _, notice in TEMPLATES]
    long_notice = TEMPLATES[3][1].replace(", to deal", ",\nto deal")
    found = license_notices(documents(spark, notices + [prose(50), f"{prose(9)}\n\n{long_notice}\n\n{prose(9)}"] + ODD_TEXTS))
    licences = {r.doc_id: r.license for r in found.collect()}
    assert licences == {**{n: name for n, (name, _) in enumerate(TEMPLATES)}, len(TEMPLATES) + 1: "MIT"}


def test_notices_inside_longer_passages_are_found(spark):
    wrapped = TEMPLATES[3][1].replace(" ", "\n")
    texts = [
        "Copyright (c) 2021 Jane Doe. Released under the MIT License.",  # an invented holder
        TEMPLATES[2][1] + " See the LICENSE file for details and the list of authors.",
        "\n".join(prose(4) for _ in range(70)) + "\n" + wrapped + "\n" + prose(9),
        f"{prose(20)} {TEMPLATES[1][1]} {TEMPLATES[9][1]} {prose(20)} {TEMPLATES[1][1]}",
        "The license of the work is under the terms of this project.",
    ]
    found = license_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license, r.dice) for r in found) == [(0, "MIT", 1.0), (1, "MIT", 1.0), (2, "MIT", 1.0), (3, "BSD", 1.0), (3, "MIT", 1.0)]
    assert {r.passage for r in found if r.doc_id == 0} == {"released under the mit license"}


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixture_reaches_its_weights(spark, least):
    vocabularies = {"x": WORDS[:100], "y": WORDS[100:200]}
    texts = [prose(50, vocabularies["x" if n % 4 else "y"]) for n in range(400)]
    docs = documents(spark, texts + ODD_TEXTS[:3])
    labelled = spark.createDataFrame([(t, "x" if n % 4 else "y") for n, t in enumerate(texts[:200])] + [(None, "x"), ("a", None)], "text string, domain string")
    mixture = fit_mixture(docs, labelled, {"x": 0.5, "y": 0.5, "none": 1.0}, least)
    assert mixture.expected["x"] == pytest.approx(mixture.expected["y"], rel=0.05)
    copies = {r.doc_id: r._mix.copies for r in document_rates(docs, mixture).collect()}
    assert sum(copies[n] for n in range(400) if n % 4 == 0) == pytest.approx(sum(copies[n] for n in range(400) if n % 4), rel=0.2)
    assert least == 0 or min(copies.values()) >= 1
    assert mixed(docs, mixture).columns == docs.columns
    assert mixed(docs, fit_mixture(docs, labelled.limit(0), {"x": 1.0}, least)).count() == docs.count()


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice">We use</div>{body}<div id="comments"><p>First!</p></div><form><p>Search</form><footer>(c)</footer>"""


def test_article_text_without_furniture():
    body = "<article><header><h1>A &amp;\n B</h1></header><script>'</p>'</script><p>one<br>two <b>th</b>ree<p>four<ul><li>x<li>y</ul><aside>ad</aside></article>"
    assert main_text(PAGE.format(body=body)).split("\n\n") == ["A & B", "one two three", "four", "x", "y"]
    assert main_text(PAGE.format(body="<div><p>text</p></div>")) == "text"
    assert [main_text(h) for h in (None, "", "<", "<p", "a<!-- b", "</p></p>x")] == ["", "", "<", "<p", "a", "x"]
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_recurring_subtrees_go_but_copied_articles_stay(spark):
    follow = "<div class='x1'>Follow our channel for more</div>"
    copied = f"<article><p>{prose(60)}</p></article>"
    pages = [(n, "https://a.example/%d" % n, f"<body>{follow}<div><p>{prose(20)}</p></div></body>") for n in range(20)]
    pages += [(n, "https://b.example/%d" % n, f"<body><div>{prose(5)}</div>{copied}</body>") for n in range(20, 40)]
    pages += [(40, None, pages[0][2]), (41, "https://a.example/", None), (42, "no address", ""), (43, "https://c.example/", pages[0][2])]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert not any("Follow" in found[n] for n in range(20)) and all(len(found[n].split()) == 20 for n in range(20))
    assert all(len(found[n].split()) == 60 for n in range(20, 40))
    assert "Follow" in found[40] and found[41] == found[42] == "" and "Follow" in found[43]


def test_a_block_on_few_pages_of_a_large_host_goes(spark):
    menu = "<div><a>Section menu</a></div>"
    pages = [(n, f"https://a.example/{n}", f"<body>{menu if n < 6 else ''}<div><p>{prose(20)}</p></div></body>") for n in range(200)]
    found = page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 200 and all(len(r.text.split()) == 20 for r in found)


@pytest.mark.parametrize("name", ["content has-sidebar", "social", "notice-page", "search", "related", "has-header"])
def test_names_of_wrappers_do_not_delete_the_text(name):
    furniture = "<div class='sidebar'>Top ten</div>"
    comments = f"<div id='comments'><p>{prose(90)}</p></div>"
    for body in ("<article><p>The text of the page</p></article>", "<main><p>The text of the page</p></main>"):
        assert main_text(f"<body><div class='{name}'>{furniture}{body}</div>{comments}</body>") == "The text of the page"
        assert main_text(f"<body>{body.replace('<p>', f'<div id={name.split()[0]}><p>')}{comments}</body>") == "The text of the page"
    assert main_text(f"<body><div class='{name}'>{furniture}<p>The text of the page</p></div></body>") == "The text of the page"


def test_copied_articles_keep_lists_tables_and_nested_blocks(spark):
    rows = "".join(f"<tr><td>{prose(3)}</td></tr>" for _ in range(3))
    parts = f"<p>{prose(40)}</p><ul><li>{prose(4)}<li>{prose(4)}</ul><table>{rows}</table><div><div>{prose(9)}</div><section>{prose(9)}</section></div>"
    share = "<div>Tell your friends</div>"
    pages = [(n, f"https://a.example/{n}", f"<body><div>{prose(5)}</div><article>{parts}</article></body>") for n in range(20)]
    pages += [(n, f"https://b.example/{n}", f"<body><main><div>{parts}</div><span>{prose(2)}</span></main></body>") for n in range(20, 40)]
    pages += [(n, f"https://c.example/{n}", f"<body><article><p>{prose(20)}</p>{share}</article></body>") for n in range(40, 60)]
    found = {r.page_id: len(r.text.split()) for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {n: 75 if n < 20 else 77 if n < 40 else 20 for n in range(60)}
