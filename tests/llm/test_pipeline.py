"""The order of the mix, pages that say things twice, and the whole pipeline; all texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adscope.llm import language, mixing, page_text


def test_every_slice_of_the_mix_holds_all_sources_at_their_weights(spark):
    sizes = {"big": 6_000, "middle": 3_000, "small": 1_000}
    rows = [(i, f"text number {i} of {s}", s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_tokens=500).select("source", "mix_position").collect()
    total = Counter(r.source for r in mixed)
    slices = Counter((min(int(r.mix_position * 20), 19), r.source) for r in mixed)
    for (_, source), n in slices.items():
        assert abs(n - total[source] / 20) <= 2
    assert len(slices) == 60


def test_each_reading_orders_the_blocks_anew(spark):
    rows = [(i, "four words of text", "big" if i < 8_000 else "small") for i in range(9_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=2.0, block_tokens=100).filter("source = 'small'")
    orders = [[r.doc_id for r in mixed.filter(F.col("reading") == k).orderBy("mix_position").collect()] for k in (0, 1)]
    assert len(orders[0]) == 1_000 and abs(len(orders[1]) - 1_000) <= 1
    assert set(orders[1]) <= set(orders[0]) and orders[0][: len(orders[1])] != orders[1]


def test_pages_keep_what_they_say_twice(spark):
    page = "<article><p>Story {0} once more</p><p>Story {0} once more</p></article><p>Same on all pages</p><p>Same on all pages</p>"
    rows = [(i, "http://site.example/a", page.format(i)) for i in range(8)] * 2
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.text) for r in found) == {(i, f"Story {i} once more Story {i} once more"): 2 for i in range(8)}


@pytest.mark.parametrize("item, around", [("<li>Item", "ul"), ("<tr><td>Item<td>Item", "table"), ("<dt>Item<dd>Item", "dl")])
def test_elements_without_end_tags_do_not_nest(item, around):
    blocks = page_text.text_blocks(f"<{around}>{item * 300}</{around}>")
    assert {b[1] for b in blocks} == {"Item"} and max(len(b[0]) for b in blocks) < 20
    inner = page_text.text_blocks("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>")
    assert [b[0] for b in inner] == ["ul/li", "ul/li/ul/li", "ul/li/ul/li", "ul/li"]


CLASHING = ["1 AS _text", "'kept' AS score", "'kept' AS lang_pred", "2 AS row", "3 AS reading", "4 AS mix_position", "5 AS document"]


def test_language_ids_pass_on_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string").selectExpr("*", "1 AS _text", "2 AS row")
    found = language.identify_languages(docs, language.fit_language_model(["some words", "otras palabras"], ["en", "es"])).first()
    assert (found.doc_id, found._text, found.row) == (1, 1, 2)


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark):
    rng = random.Random(1)
    words = {"en": "the of and weather house walks under bright morning river".split(),
             "es": "el de y tiempo casa camina bajo clara mañana río".split()}
    texts = [(i, " ".join(rng.choices(words[l], k=40)), l, "web" if i % 4 else "books", 0) for i in range(120) for l in [rng.choice(["en", "es"])]]
    odd = [(200, None, None, None, None), (201, "", "en", "web", 0), (202, "12 34", "en", "web", 5), (203, texts[0][1], None, "web", 0)]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", *CLASHING)
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test-stage")
        steps[name] = docs
        assert name == "packing" or docs.columns == columns
    kept = {r.doc_id for r in steps["language"].collect()}
    assert kept == set(range(120)) | {203}
    assert {r.score for r in steps["language"].collect()} == {"kept"}
    assert {r.doc_id for r in steps["near duplicates"].collect()} == set(range(120))
    assert {r.doc_id for r in steps["packing"].collect()} == set(range(120))
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        empty = corpus_pipeline.stored(stage(spark, empty, ""), "test-stage")
    assert empty.count() == 0
