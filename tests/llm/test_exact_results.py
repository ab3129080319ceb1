"""Operators with exact results, against plain versions of them on small tables with odd rows."""

import hashlib
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from adscope.llm import centroids, exact_copies, lexical_search

# Columns that share names with those that the operators make.
EXTRA = ["'x' AS version", "1 AS length", "2 AS rank", "'y' AS score", "null AS cluster"]
LONG = " ".join(f"Word{i % 977}" for i in range(6_000))
TEXTS = [
    (1, "The quick Fox"), (2, "the QUICK fox"), (3, "the quick fox "), (4, "Épée über alles"), (5, "épée über alles"),
    (6, "ÉPÉE ÜBER ALLES"), (7, ""), (8, None), (9, LONG), (10, LONG.upper()), (11, LONG + "!"), (12, "a" * 3_000),
    (13, "b" * 3_000), (14, "the quick fox"), (None, "no id"), (None, "NO id"), (15, "fox 7 fox é-fox"),
]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", *EXTRA)


def views(base_dir, *tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con


def copies_by_hand(rows):
    ids = {}
    for i, text in rows:
        ids.setdefault(lowered(text), []).append(i)
    best = {t: max((i for i in own if i is not None), default=None) for t, own in ids.items()}
    return Counter((i, best[lowered(t)], len(ids[lowered(t)])) for i, t in rows)


# The second setting lets most texts share a fingerprint, so that comparing them decides.
@pytest.mark.parametrize("moduli", [exact_copies.MODULI, ((3, 2), (2, 1))])
def test_exact_duplicates_equal_plain_grouping(docs, moduli):
    found = exact_copies.exact_duplicates(docs, chunk_bytes=1_000, moduli=moduli).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == copies_by_hand(TEXTS)
    assert sum(r.kept for r in found) == len({lowered(t) for _, t in TEXTS})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_keep_one_of_repeated_rows(spark, docs):
    rows = [(1, "same"), (1, "same"), (1, "SAME"), (2, LONG), (2, LONG)]
    found = exact_copies.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1_000).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == copies_by_hand(rows)
    assert Counter(r.doc_id for r in found if r.kept) == {1: 1, 2: 1}
    assert exact_copies.exact_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_copies_are_compared_in_shares(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "COMPARED_ROWS", 7)
    rows = [(i, "Copied text" if i % 2 else "copied TEXT") for i in range(100)] + [(200, "copied tex")]
    found = exact_copies.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == copies_by_hand(rows)


def test_chunk_shares_add_up_to_the_value_of_the_whole(spark):
    text = "Ünïcode and ASCII, " * 40
    (modulus, point), _ = exact_copies.MODULI
    value = 0
    for byte in text.lower().replace("Ü", "ü").encode():
        value = (value * point + byte) % modulus
    table = spark.createDataFrame([(1, text.lower())], "doc_id long, text string")
    prints = {size: exact_copies.fingerprints(table, size).first().fingerprint for size in (3, 64, 1 << 16)}
    assert {p >> 31 for p in prints.values()} == {value} and len(set(prints.values())) == 1


def test_document_copies_equal_their_sql(spark, base_dir):
    want = views(base_dir, "documents").execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.document_copies(spark, base_dir).collect())) == sorted(want)


def ranked_by_hand(rows, items, top):
    """Scores every document for every item, term by term."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    uses = [(i, Counter(words(t))) for i, t in rows if words(t)]
    holding = Counter(t for _, u in uses for t in u)
    total = sum(u.total() for _, u in uses)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in words(text)}
        scores = []
        for i, u in uses:
            m = 100 - 90 + 90 * u.total() * len(uses) // total
            scores.append((sum(
                math.floor(1000 * math.log((2 * len(uses) + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * u[t] // (1000 * u[t] + 8 * m)) for t in asked if u[t]
            ), i))
        scores = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1] or 0))
        out += [(item, k, i, score) for k, (score, i) in enumerate(scores[:top], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_items", [500, 2])
def test_ranks_equal_those_of_scoring_term_by_term(spark, docs, block_items):
    items = [
        (1, "Quick, quick fox?"), (2, "the fox and word1 word2 word3"), (3, None), (4, "..."), (5, "épée alles word1 word2"),
        (6, "unheard"), (7, LONG), (8, "the fox"), (8, "id"), (None, "fox é"), (9, "word1 word2 word3"),
    ]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 AS doc_id", *EXTRA)
    found = lexical_search.rank_documents(docs, table, top=4, block_items=block_items).collect()
    assert Counter(map(tuple, found)) == ranked_by_hand(TEXTS, items, 4)


def test_search_of_empty_tables_is_empty(spark, docs):
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_to_each_query():
    rng = np.random.default_rng(2)
    queries = [set(rng.integers(0, 40, n).tolist()) for n in rng.integers(0, 25, 60)]
    sums, rows = lexical_search.shared_sums(queries, 40)
    members = {t: [t] for t in range(40)}
    for k, (a, b) in enumerate(sums, 40):
        members[k] = members[a] + members[b]
    assert [sorted(t for part in row for t in members[part]) for row in rows] == [sorted(q) for q in queries]
    assert len(sums) + sum(map(len, rows)) < 0.9 * sum(map(len, queries))


def test_documents_for_items_equal_their_sql(spark, base_dir):
    want = views(base_dir, "documents", "benchmark").execute(lexical_search.DOCUMENTS_FOR_ITEMS_SQL).fetchall()
    assert sorted(map(tuple, lexical_search.documents_for_items(spark, base_dir).collect())) == sorted(want)


def clustered_by_hand(rows, clusters, rounds):
    """Squared distances of all vectors to all centroids, component by component."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "~", r[1]))
    matrix = np.array([v for _, v in rows], np.int64)
    centers = matrix[:clusters].copy()
    for step in range(rounds + 1):
        distance = ((matrix[:, None] - centers) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest.tolist()) if step < rounds else ():
            centers[c] = [sum(column) // int((nearest == c).sum()) for column in matrix[nearest == c].T.tolist()]
    found = Counter((i, int(c), int(d)) for (i, _), c, d in zip(rows, nearest, distance.min(axis=1)))
    return found, centers


def test_clusters_equal_those_of_plain_distances(spark, monkeypatch):
    monkeypatch.setattr(centroids, "SHARD_VECTORS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (300, 5)))]
    rows += [(1_000 + i, rows[3][1]) for i in range(150)] + [rows[0], (None, [9, 9, 9, 9, 9])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", *EXTRA)
    for block in (1, 2, 5):
        found, centers = centroids.cluster_vectors(table, clusters=6, rounds=3, block=block)
        want, plain = clustered_by_hand(rows, 6, 3)
        assert Counter(map(tuple, found.collect())) == want and (centers == plain).all()
    found, centers = centroids.cluster_vectors(table.filter("vec_id < 3"), clusters=16)
    assert found.count() == 4 and len(centers) == 4
    assert centroids.cluster_vectors(table.limit(0))[0].count() == 0


def test_vectors_with_missing_or_infinite_components_are_left_out(spark):
    rows = [(1, [0.5, -0.01]), (2, [1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("-inf"), 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in centroids.integer_vectors(table, dimensions=2).collect()] == [(1, [32, -1])]


def test_embedding_clusters_cover_the_table(spark, base_dir):
    found = centroids.embedding_clusters(spark, base_dir).collect()
    rows = spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")).select("vec_id", "embedding").collect()
    want, centers = clustered_by_hand([(r[0], np.floor(64 * np.array(r[1], float)).astype(int).tolist()) for r in rows], 16, 3)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found) == want
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    assert all(r.centroid_sha256 == digests[r.cluster] and r.inertia == sum(x.distance for x in found) for r in found)
    assert {r.cluster: r.cluster_inertia for r in found} == {
        c: sum(r.distance for r in found if r.cluster == c) for c in {r.cluster for r in found}}
