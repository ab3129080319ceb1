"""Each corpus operator on small tables with odd rows, against a plain version."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adscope.llm import (
    graph_search, language, licences, mixing, packing, page_text, personal_data, repeated_lines, simhash,
    term_fingerprints,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, tokens long"
# Made-up texts: a passage that repeats, a near copy, empty and null ones.
PASSAGE = "\n".join(f"line {i} of a passage that several documents share word for word" for i in range(6))
LONG = " ".join(f"word{i % 977}" for i in range(6_000))
ROWS = [
    (1, f"first intro\n{PASSAGE}\nfirst end", "en", "a", None, "x", 1),
    (2, f"second intro\n\n{PASSAGE}\nsecond end", "en", "a", None, "x", 1),
    (3, LONG, "en", "b", None, None, None),
    (3, LONG, "en", "b", None, None, None),
    (4, LONG + " changed", None, "b", None, None, None),
    (5, "", "en", None, None, None, None),
    (6, None, None, None, None, None, None),
    (None, "no id here", "en", "a", None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golay_indices_correct_three_errors():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 200)
    index = simhash.codeword_index(words)
    assert index.min() >= 0 and index.max() < 4096
    _, errors = simhash._golay()
    assert len(set(errors.tolist())) == 2048
    code = words ^ errors[_syndromes(words)]
    for bits in combinations(range(0, 23, 5), 3):
        assert (simhash.codeword_index(code ^ sum(1 << b for b in bits)) == index).all()


def _syndromes(words):
    remainders, _ = simhash._golay()
    out = np.zeros_like(words)
    for b, r in enumerate(remainders):
        out ^= (words >> b & 1) * r
    return out


def test_fuzzy_keys_meet_for_every_three_bit_difference():
    value = np.array([0x0123456789ABCDEF], np.int64)
    flips = [sum(1 << b for b in bits) for n in (1, 2, 3) for bits in combinations(range(0, 64, 3), n)]
    others = np.array(flips, np.uint64).view(np.int64) ^ value
    own = set(simhash.fuzzy_keys(value)[1].tolist())
    rows, keys = simhash.fuzzy_keys(others)
    assert {r for r, k in zip(rows.tolist(), keys.tolist()) if k in own} == set(range(len(others)))


def test_crowded_keys_lose_no_link(spark):
    # A dense group: all settings of nine bits, some of them far from each other, and a few strays.
    places = [0, 7, 15, 22, 30, 41, 50, 58, 63]
    values = [sum(1 << p for k, p in enumerate(places) if n >> k & 1) for n in range(512) if n.bit_count() % 4 == 0]
    values += [0xFFFF << 20, 0xFFFF << 20 | 7, 0xFF << 33]
    prints = np.array(values, np.uint64).view(np.int64).tolist()

    def groups(links):
        label = {p: p for p in prints}
        for _ in prints:
            before = dict(label)
            for u, v in links:
                label[u] = label[v] = min(label[u], label[v])
            if label == before:
                return label

    def bits(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count()

    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = groups([p for p in combinations(prints, 2) if bits(*p) <= 3])
    for crowded in (4, 4_096):
        links = [tuple(r) for r in simhash.fingerprint_links(table, crowded=crowded).collect()]
        assert all(bits(*p) <= 3 for p in links) and groups(links) == want


def test_near_duplicates_keep_one_of_each_group(docs, empty):
    # Names the group of each text by comparing all pairs until nothing changes.
    prints = {r[:2]: simhash.fingerprint(r[1]) for r in ROWS}
    group = {k: k[0] for k in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3:
                group[a] = group[b] = min((x for x in (group[a], group[b]) if x is not None), default=None)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(k[0], g) for k, g in group.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id in (3, 4, 5, 6)) == [3, 5]
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_repeated_lines_lose_later_copies(docs, empty):
    out = repeated_lines.drop_repeated_lines(docs.filter("doc_id is null or doc_id not in (3, 4)"))
    text = {r.doc_id: r.text for r in out.collect()}
    assert text == {1: ROWS[0][1], 2: "second intro\n\nsecond end", 5: "", 6: None, None: "no id here"}
    assert out.columns == docs.columns
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_short_repeats_that_overlap_are_no_long_one(spark):
    # Each pair of neighbouring lines occurs in an earlier text, but no three lines do.
    lines = [f"short line {i}" for i in range(30)]
    rows = [(i, "\n".join(lines[i : i + 2])) for i in range(29)] + [(100, "\n".join(lines))]
    out = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == dict(rows)


def test_repeated_runs_are_the_longest_shared_with_earlier_text(spark):
    rng = np.random.default_rng(3)
    texts = [[str(x) for x in rng.integers(0, 3, n)] for n in rng.integers(1, 14, 25)] + [["a", "b", "c"] * 4] * 2
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    starts = [(i, p) for i, t in enumerate(texts) for p in range(len(t))]
    want = {}
    for k, (i, p) in enumerate(starts):
        shared = max((len(os.path.commonprefix([texts[i][p:], texts[j][q:]])) for j, q in starts[:k]), default=0)
        if shared:
            want[i, p] = shared
    found = repeated_lines.repeated_runs(table).collect()
    assert len(found) == len(want) and {(r.doc.doc_id, r.place): r.lines for r in found} == want


def test_mix_reads_all_documents_and_meets_its_budget(spark, docs, empty):
    rows = [(i, "one two three four", None, "big" if i < 800 else "small", None, None, None) for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=1.5)
    counts = {r.source: (r["count(1)"], r.n) for r in mixed.groupBy("source").agg(
        F.count(F.lit(1)), F.count_distinct("doc_id").alias("n")).collect()}
    assert counts["big"] == (800, 800) and counts["small"][1] == 200 and abs(counts["small"][0] - 300) <= 1
    assert mixing.mix_sources(docs).count() >= len(ROWS)
    assert mixing.mix_sources(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    path = packing.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, sequence_tokens=256, open_windows=4)
    rows = pieces.collect()
    for doc_id, text in {r[:2] for r in ROWS}:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want = np.array(ids, "<u4").tobytes()
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        copies = sum(r[:2] == (doc_id, text) for r in ROWS)
        assert sum(r.length for r in own) == copies * len(ids)
        assert all(want[4 * r.start : 4 * (r.start + r.length)] == bytes(r.ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    first = packing.piece_checksums(pieces.limit(1)).first()
    assert first.ids_crc32 in {zlib.crc32(bytes(r.ids)) for r in rows}
    assert packing.pack_documents(empty, path).count() == 0


def test_language_model_on_held_out_documents(spark, base_dir, docs, empty):
    found = language.document_languages(spark, base_dir)
    labels = spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    model = language.train_on(docs.select("text", "lang"))
    out = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert out[1][0] == "en" and out[5] == out[6] == ("und", 0.0)
    assert language.identify_languages(empty, language.train_on(empty.select("text", "lang"))).count() == 0


def test_graph_search_finds_exact_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist()) for i in range(60)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (None, vectors[3].tolist()), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = graph_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), nearest=5).collect()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = (matrix @ matrix[ids == query][0]).round(9)
        best = [i for i in ids[np.lexsort((ids, -score))] if i != query][:5]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        hits, total = hits + len(set(best) & set(got)), total + 5
    assert len(found) == total and hits / total > 0.95
    assert graph_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_page_text_leaves_out_what_is_beside_the_article(spark):
    def page(i, body):
        return f"<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav>{body}<footer>x</footer></body></html>"

    rows = [
        (i, "http://site.example/a", page(i, f"<div>Read our terms</div><div class=text><p>Story {i} &amp; more<p>of  <b>it</b></div>"
                                              f"<div class='comments'>Nice {i}</div>")) for i in range(8)
    ] + [(8, None, None), (9, "http://other.example/", "<article><h1>Title</h1>Body<script>x()</script></article>")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} & more of it" for i in range(8)} | {8: "", 9: "Title Body"}


def test_page_text_leaves_out_what_repeats_within_the_article(spark):
    page = "<main><div>We moved to a new office</div><ul><li><a href=/>Home</a></ul><p>Story {0}</p><p>Told by {0}</p></main>"
    rows = [(i, "http://site.example/a", page.format(i)) for i in range(8)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} Told by {i}" for i in range(8)}


def test_page_text_keeps_articles_in_wrappers_named_after_their_parts():
    page = (
        "<html class='no-overlay'><body class='single has-sidebar comments-open'><div class='sidebar-left'>"
        "<div class='sidebar'>Beside</div><article class='post related'>Story<div class='comments'>"
        "<article class='comment'>Nice</article></div></article></div></body></html>"
    )
    assert [b[1] for b in page_text.text_blocks(page) if b[3] >= 1] == ["Story"]
    page = "<body id='menu'><div id='content' class='with-sidebar'><p>Story</p></div><div class='sidebar'>Beside</div></body>"
    assert [b[1] for b in page_text.text_blocks(page) if b[3] >= 1] == ["Story"]


def test_personal_data_spans_equal_those_of_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c%x@d.e", "1.2.3.4.5.6.7.8 é+1 (743) 555-3824", "4111 1111 1111 1111", "@@a@b..c", "1 " * 9_000, "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(table)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert got[0] == [("email", *m.span()) for m in email.finditer(texts[0])]
    assert got[1] == [("ip", 0, 7), ("ip", 8, 15), ("phone", 17, 34)]
    assert got[2] == [("card", 0, 19)] and got[3] == got[4] == got[5] == got[6] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(table, found).collect()}
    assert clean[1] == "[ip].[ip] é[phone]" and clean[3] == texts[3] and clean[6] is None


def test_terms_that_reveal_a_value_are_marked(spark):
    # Made-up people: one nickname always stands near one address.
    near = [(i, f"report {i} about zorblat from agent{'abcdefgh'[i]} write to z@x.example soon") for i in range(8)]
    rest = [(100 + i, f"report about the weather number {i}") for i in range(60)] + [(999, "zorblat was seen")]
    table = spark.createDataFrame(near + rest, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert found[999] == [("term", "zorblat")] and ("email", "z@x.example") in found[0]
    assert found[100] == []


def test_terms_that_reveal_a_value_used_once_are_marked(spark, base_dir):
    # Made-up people: an address that occurs in one text, and in a copy of it.
    rows = [(i, "ask zorblat about the weather, write to z@x.example about the report") for i in (0, 1)]
    rows += [(100 + i, f"report about the weather, ask or write to number {i}") for i in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert got[0] == got[1] == [("email", "z@x.example"), ("term", "zorblat")] and got[100] == []
    real = personal_data.document_personal_data(spark, base_dir)
    assert real.filter(F.col("spans").contains("term:")).count() > 0


def test_term_fingerprints_follow_the_text(docs, empty):
    rows = term_fingerprints.compare_edits(docs).collect()
    assert len(rows) == len(ROWS)
    same = [r for r in rows if r.doc_id == 3]
    assert same[0].fingerprint == same[1].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert term_fingerprints.compare_edits(empty).count() == 0


def test_licences_are_found_when_reworded(spark):
    words = licences.TEMPLATES["MIT"][2].split()
    words[10] = "changed"
    del words[30:33]
    texts = ["Intro. Released under the MIT License. End", " ".join(words), "no licence at all", "", None]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in found] == [(0, "MIT"), (1, "MIT")]
    assert texts[0][found[0].start : found[0].end] == "Released under the MIT License"
    assert 0.9 < found[1].coverage < 1
