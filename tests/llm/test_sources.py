"""Benchmark leaks, licences and page texts on made-up rows, and the whole pipeline."""

from __future__ import annotations

import itertools
import os
import textwrap

import pytest

import corpus_pipeline
from llm_texts import ODD_TEXTS, texts, words
from retentio.llm import decontamination, license_digests, page_text


def test_every_overlap_with_two_replaced_words_hits_a_mask():
    for replaced in itertools.combinations(range(decontamination.WINDOW_WORDS), 2):
        assert any(not {start + place for place in mask} & set(replaced)
                   for mask in decontamination.MASKS
                   for start in range(decontamination.WINDOW_WORDS - mask[-1]))


def test_leaks_are_found_with_replaced_words_and_clean_texts_left_alone(spark, odd_docs, no_docs):
    item, other = words(900, 30), words(901, 9)
    changed = item.split()
    changed[4], changed[11] = "new", "words"
    few = item.split()[:16]
    scattered = [w if i % 3 else "other" for i, w in enumerate(item.split())]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([
        (1000, words(1, 20) + " " + item.upper() + " " + words(2, 5)),
        (1001, words(3, 20) + "\n" + " ".join(changed)), (1002, " ".join(few)),
        (1003, " ".join(scattered)), (1004, words(4, 3) + " " + other)], "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "short one"),
                                       (1, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.matching_words)
             for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1000, 1): (20, 30), (1001, 1): (20, 28), (1002, 1): (0, 16), (1004, 2): (3, 9)}
    assert decontamination.contaminated(no_docs, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_whichever_two_words_differ(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in (1, 3, 7, 8, 9, 12)]
    rows, expected = [], set()
    for n, text in items:
        for gone in itertools.combinations(range(n), 2) if n >= 8 else [()]:
            changed = " ".join("new" if i in gone else w for i, w in enumerate(text.split()))
            for around in ("before {} and a few words that come after it", "{}"):
                expected.add((len(rows), n))
                rows.append((len(rows), around.format(changed)))
    rows.append((9999, "w7x0 w7x1 w7x2 new w7x4 w7x5 w7x6"))  # shorter items allow no other word
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_a_common_phrase_at_the_edge_of_a_document_is_no_leak(spark):
    item = words(900, 30).split()
    rows = [(1, words(1, 40) + " " + " ".join(item[:8])), (2, " ".join(item[-12:]) + " " + words(2, 40)),
            (3, words(3, 40) + " " + " ".join(item[:13])), (4, " ".join(item[5:14]))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                         spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {3, 4}


def test_licences_match_despite_case_spelling_and_copyright_lines(spark, odd_docs, no_docs):
    known = license_digests.known_licenses(spark)
    mit = license_digests.KNOWN_LICENSES["MIT"][1]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([
        (1000, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("\n", "  \n")),
        (1001, "Some text.\nlicensed under the APACHE licence, version 2.0\nMore text."),
        (1002, "We like the MIT License."), (1003, mit[:-20])], "doc_id bigint, text string"))
    found = {tuple(r) for r in license_digests.find_licenses(docs, known).collect()}
    assert found == {(1000, "MIT", True, 0), (1001, "Apache-2.0", False, 1)}
    assert license_digests.find_licenses(no_docs, known).count() == 0


def test_whole_licences_match_at_every_line_width(spark):
    known = license_digests.known_licenses(spark)
    texts = {name: max((r.text for r in known.collect() if r.license_id == name), key=len)
             for name in ("MIT", "Apache-2.0", "GPL-3.0", "GPL-2.0")}
    texts["MIT"] = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + texts["MIT"]
    texts["Apache-2.0"] += "\n\nMore advice on how to apply it. " * 200
    wrapped = [(width * 10 + i, "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n")))
               for width in range(50, 101) for i, text in enumerate(texts.values())]
    docs = spark.createDataFrame(wrapped, "doc_id bigint, text string")
    found = {(r.doc_id, r.license_id) for r in license_digests.find_licenses(docs, known).where("whole_text").collect()}
    assert found == {(width * 10 + i, name) for width in range(50, 101) for i, name in enumerate(texts)}


def test_whole_licences_match_with_titles_owners_and_without_advice(spark):
    known = license_digests.known_licenses(spark)
    whole = {r.license_id: r.text for r in known.collect() if len(r.text) > 1000}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause",
            "BSD-3-Clause"} <= set(whole)
    apache = max((r.text for r in known.collect() if r.license_id == "Apache-2.0"), key=len)
    bsd = (whole["BSD-3-Clause"].replace("the University nor", "Somebody Else nor").replace("3. ", "* ")
           .replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE OWNER OR"))
    texts = {"MIT": "MIT License\n\nCopyright (c) 2020 Somebody\nAll rights reserved.\n"
                    + license_digests.KNOWN_LICENSES["MIT"][1],
             "BSD-3-Clause": "BSD 3-Clause License\n\n" + bsd, "GPL-3.0": whole["GPL-3.0"],
             "Apache-2.0": apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody")}
    rows = list(enumerate(texts.values())) + [
        (10, '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not'),
        (11, apache[:apache.index("APPENDIX")]), (12, "MIT License")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.license_id, r.whole_text) for r in license_digests.find_licenses(docs, known).collect()}
    assert found == {(i, name, True) for i, name in enumerate(texts)} | {
        (10, "Apache-2.0", False), (11, "Apache-2.0", True)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">OK?</div>
{}<aside>More</aside><form>Name <input></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_boilerplate():
    article = """<article><h1>Big &amp; small</h1><p>One  <b>two</b>\nthree<br>four<p>Fi&eacute;ve
        <!-- no --><div class="ad">Buy</div><ul><li>six</li></ul><section id="comments">Nice!</section></article>"""
    assert page_text.main_text(PAGE.format(article), set()) == "Big & small\nOne two three four\nFiéve\nsix"
    for odd, text in [("", ""), ("plain", "plain"), ("<p>cut <b", "cut"), ("<script>x", ""), ("a < b", "a < b"),
                      ("</div></p>x", "x"), ("<article>a</article><article>b", "a\nb"), ("&nbsp; \n", "")]:
        assert page_text.main_text(odd, set()) == text


def test_recurring_subtrees_go_and_unique_ones_stay(spark):
    body = '<body><div><p>Welcome to the site</p></div><div><p>Story {}</p></div></body>'
    rows = [(i, f"https://Host.example/{i}", body.format(i)) for i in range(6)]
    rows += [(10, "https://other.example/", body.format(10)), (11, None, None), (12, "no host", body.format(12))]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert {found[i][0] for i in range(6)} == {f"Story {i}" for i in range(6)}
    assert found[10][0] == "Welcome to the site\nStory 10" and found[11] == ("", 0)
    assert found[12][0].startswith("Welcome")


def _page_texts(spark, bodies):
    rows = [(i, f"https://{host}/{i}", f"<html><body>{body}</body></html>")
            for i, (host, body) in enumerate(bodies)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_templates_in_articles_go_and_articles_are_only_a_hint(spark):
    shared = "<div><p>Read our magazine every week</p></div>"
    bodies = [("a", f"<article><p>{words(i, 40)}</p>{shared}</article>") for i in range(5)]
    cards = "<article>One card</article><article>Two cards</article>"
    bodies += [("b", f"<div><p>{words(50, 60)}</p></div>{cards}")]
    edited = [words(60 + i, 30) for i in range(4)]  # one article with another last paragraph each time
    bodies += [("c", "<article>" + "".join(f"<p>{t}</p>" for t in edited) + f"<p>Edit {i}</p></article>")
               for i in range(4)]
    assert _page_texts(spark, bodies) == ([words(i, 40) for i in range(5)] + [words(50, 60)] + [
        "\n".join([*edited, f"Edit {i}"]) for i in range(4)])


def test_copies_make_no_template_and_many_pages_do_on_any_host(spark):
    copies = [("a", f"<div><p>{words(1, 30)}</p></div>")] * 4
    menu = "<div>Section menu</div>"
    large = [("b", (menu if i < 60 else "") + f"<div>Story {i}</div>") for i in range(400)]
    assert _page_texts(spark, copies + large) == [words(1, 30)] * 4 + [f"Story {i}" for i in range(400)]


@pytest.fixture(scope="module")
def corpus_folder(odd_docs, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(2000 + i, words(300 + i, 60)) for i in range(20)] + [(3000, words(305, 60)), (3001, words(900, 30))]
    odd_docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(
        rows, "doc_id bigint, text string").selectExpr("*", "'x' AS lang")).write.parquet(
        os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, words(900, 30))], "item_id bigint, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet"))
    return folder


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, corpus_folder):
    docs = spark.read.parquet(os.path.join(corpus_folder, "documents.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, corpus_folder).collect()}
    before = texts(docs)
    assert set(range(2000, 2020)) <= kept
    assert not kept & {3000, 3001}
    assert all(any(c.isalpha() for c in before[doc]) for doc in kept)
    assert len(before) == len(ODD_TEXTS) + 22


def test_every_stage_but_the_last_returns_the_columns_it_got(spark, corpus_folder, no_docs, odd_docs):
    for docs in (no_docs, odd_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, corpus_folder).dtypes == docs.dtypes


def test_frames_and_parts_of_articles_keep_their_text():
    story = "".join(f"<p>{words(i, 30)}</p>" for i in range(4))
    text = "\n".join(words(i, 30) for i in range(4))
    for frame in ('<div class="site no-sidebar"><article>{}</article></div>', '<main class="search-open">{}</main>',
                  '<div class="layout has-sidebar"><article>{}</article></div>', '<div class="banner"><main>{}</main></div>',
                  '<div id="promo">{}</div>'):
        assert page_text.main_text(f"<body>{frame.format(story)}<div class=ad>Buy now</div></body>", set()) == text
    parts = '<article><section id="related-work"><p>Earlier work.</p></section><div class="share-price">12</div></article>'
    assert page_text.main_text(parts, set()) == "Earlier work.\n12"
    comments = f'<article>{story}</article><div class="comments"><article><p>First!</p></article></div>'
    assert page_text.main_text(comments, set()) == text


def test_odd_page_tables(spark):
    schema = "page_id bigint, url string, html string, text int, host string, template string"
    assert page_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
    long = "<p>" + words(1, 60000) + "</p>"
    rows = [(1, "http://a.example/1", long, 1, "x", "y"), (2, None, None, None, None, None)]
    found = page_text.extract_pages(spark.createDataFrame(rows, schema)).orderBy("page_id").collect()
    assert [tuple(r) for r in found] == [(1, "http://a.example/1", words(1, 60000), len(words(1, 60000))), (2, None, "", 0)]
