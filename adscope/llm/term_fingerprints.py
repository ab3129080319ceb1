"""I-Match fingerprints: hashes of a document's telling terms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

# The inverse-document-frequency band: terms in at least one document in
# RAREST and at most one in COMMONEST.
RAREST = 2_000
COMMONEST = 10
# Number of randomised lexicon subsets in a fingerprint.
SUBSETS = 16
# Documents that are ordered together to find each one's successor, and the
# ranges of ids of like size that are divided into such groups.
_TOGETHER = 4_096
_RANGES = 64
# A larger lexicon is joined by a shuffle.
_BROADCAST_TERMS = 2_000_000


def _terms(text: Column) -> Column:
    """Distinct lower-case words and numbers of a text, as hashes."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(texts: DataFrame, rarest: int = RAREST, commonest: int = COMMONEST) -> DataFrame:
    """Terms within the inverse-document-frequency band: ``(term)``.

    At most ``rarest`` times the mean number of terms in a document fit into
    the band, whatever the number of documents.  A term of a single document is
    never too common.
    """
    counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    total = texts.count()
    return counts.filter(
        (F.col("count") * rarest >= total) & (F.col("count") <= max(1, total // commonest))
    ).select("term")


def _level(terms: Column) -> Column:
    """How sparse a document's small subsets are: each has one or two of its terms."""
    return F.greatest(F.floor(F.log2(F.size(terms) / SUBSETS)), F.lit(0)).cast("int")


def _in_level(term: Column, level: Column) -> Column:
    """Whether a term belongs to the subsets of a level; each halves the one before."""
    return F.shiftrightunsigned(term, 8) % F.pow(F.lit(2.0), level).cast("long") == 0


def _marked(own: Column, edited: Column) -> Column:
    """Terms of two versions of a text, each once with the versions that have it as bits."""
    def mark(terms: Column, versions: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(versions).alias("versions")))

    return F.concat(
        mark(F.array_intersect(own, edited), 3), mark(F.array_except(own, edited), 1), mark(F.array_except(edited, own), 2)
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hashes(terms: Column) -> Column:
    """One hash of the sorted terms in each lexicon subset; empty where it has none."""
    def subsets(all_terms: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        return F.transform(numbers, lambda i: F.filter(all_terms, lambda t: F.pmod(t, F.lit(SUBSETS)) == i))

    def hashed(own: Column) -> Column:
        value = F.lpad(F.hex(F.pmod(F.xxhash64(own), F.lit(1 << 16))), 4, "0")
        return F.when(F.size(own) > 0, F.lower(value)).otherwise("")

    return F.transform(_once(terms, subsets), hashed)


def _fingerprint(telling: Column, terms_hash: Column) -> Column:
    """The fingerprint of a text from its sorted telling terms."""
    def at(terms: Column, level: Column) -> Column:
        return F.struct(
            level.alias("level"),
            F.when(F.size(terms) > 0, _hashes(terms)).otherwise(F.array(F.hex(terms_hash))).alias("all"),
            _hashes(F.filter(terms, lambda t: _in_level(t, level))).alias("fine"),
            _hashes(F.filter(terms, lambda t: _in_level(t, level + 1))).alias("coarse"),
        )

    return _once(telling, lambda terms: _once(_level(terms), lambda level: at(terms, level)))


def fingerprints(texts: DataFrame, band: DataFrame) -> DataFrame:
    """I-Match fingerprints of two versions of each text.

    ``texts`` has ``(group, place, about, own, edited)``: group and place
    identify a row, about is passed on, and the last two are the distinct terms
    of each version.  Returns ``(about, fingerprint, edited_fingerprint)``.

    The lexicon ``band`` is split at random into SUBSETS parts.  For each part,
    all terms that the text has in it are sorted and hashed together.  A long
    text has many terms in each part, and any edit changes most of these
    hashes.  So each part is also thinned by halves to nested levels, and the
    text's terms are hashed at the level at which a part holds one or two of
    them, and at the next.  A text without any term in the band has a hash of
    all its terms instead.

    A fingerprint is a struct of the level and the three lists of hashes.  It
    depends on the text and the corpus alone, so equal texts have equal ones.
    """
    known = band.select("term", F.lit(True).alias("telling"))
    if band.count() <= _BROADCAST_TERMS:
        known = F.broadcast(known)
    about = F.struct(
        "about", F.xxhash64(F.sort_array("own")).alias("own"), F.xxhash64(F.sort_array("edited")).alias("edited")
    )
    # What belongs to the whole text goes with its first term only.
    each = texts.select(
        "group", "place", about.alias("text"), F.posexplode_outer(_marked(F.col("own"), F.col("edited"))).alias("at", "one")
    ).select(
        "group", "place", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("text")).alias("text"), "one.term", "one.versions"
    )
    found = each.join(known, "term", "left").filter(F.col("telling") | F.col("text").isNotNull())
    gathered = found.groupBy("group", "place").agg(
        F.first("text", ignorenulls=True).alias("text"),
        F.collect_list(F.when(F.col("telling"), F.struct("term", "versions"))).alias("found"),
    )

    def telling(version: int) -> Column:
        own = F.filter("found", lambda f: f["versions"].bitwiseAND(version) != 0)
        return F.sort_array(F.transform(own, lambda f: f["term"]))

    return gathered.select(
        "text.about",
        _fingerprint(telling(1), F.col("text.own")).alias("fingerprint"),
        _fingerprint(telling(2), F.col("text.edited")).alias("edited_fingerprint"),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon subsets in which two documents have the same terms.

    The small subsets of a common level are compared, as far as either has a
    term there; all telling terms together count as one more subset.  Documents
    without a common level differ too much in length to be alike; equal
    fingerprints have likeness one.
    """
    level = F.greatest(a["level"], b["level"])

    def at(x: Column) -> Column:
        return F.when(x["level"] == level, x["fine"]).when(x["level"] + 1 == level, x["coarse"])

    pairs = F.filter(F.arrays_zip(at(a).alias("a"), at(b).alias("b")), lambda p: (p["a"] != "") | (p["b"] != ""))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) + (a["all"] == b["all"]).cast("int")
    return F.when(a == b, 1.0).otherwise(F.coalesce(same / (F.size(pairs) + 1), F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string."""
    lists = [F.concat_ws(".", fingerprint[name]) for name in ("all", "fine", "coarse")]
    return F.concat_ws(":", fingerprint["level"].cast("string"), *lists)


def _group(docs: DataFrame) -> Column:
    """Numbers for groups of neighbouring rows, ascending with doc_id, then version.

    Quantiles of doc_id split the rows into ranges of like size, and equal
    steps split each range, so that ids far from the others or close together
    crowd no group.  Rows without an id come last, split by version.
    """
    steps = [i / _RANGES for i in range(_RANGES)]
    borders, total = docs.agg(F.percentile_approx("doc_id", steps, 100 * _RANGES), F.count("doc_id")).first()
    without = F.lit((1 << 62) + (1 << 13)) + F.shiftright("version", 50)
    if not total:
        return without
    borders = sorted(set(borders))
    parts = max(1, total // (_RANGES * _TOGETHER))
    ends = [*borders[1:], borders[-1] + parts]
    widths = [max(1, -(-(end - low) // parts)) for low, end in zip(borders, ends)]
    # The first border may lie above the least id, as quantiles are approximate.
    above = F.greatest(F.size(F.filter(F.lit(borders), lambda b: b <= F.col("doc_id"))), F.lit(1))
    inside = F.floor((F.col("doc_id") - F.get(F.lit(borders), above - 1)) / F.get(F.lit(widths), above - 1))
    inside = F.greatest(F.least(inside, F.lit(parts - 1)), F.lit(0))
    return F.when(F.col("doc_id").isNull(), without).otherwise(above.cast("long") * parts + inside)


def with_successor(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, version, text)`` with the next one as ``next``.

    Rows come in the order of doc_id, without one last, then of version; the
    last is followed by the first.  Neighbours are dealt to groups, and the
    first row of each group is also put at the end of the group before.  The
    columns ``group`` and ``place`` identify a row.
    """
    dealt = docs.withColumn("group", _group(docs).cast("long"))
    order = F.struct("doc_id", "version")
    firsts = dealt.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("least")
    ).select("group", F.struct("least.doc_id", "least.version").alias("first"))
    before = F.lag("group").over(Window.orderBy("group"))
    last = firsts.agg(F.max("group")).scalar()
    # Stored, so that its size is known and the texts are not moved to join it.
    firsts = stored(
        firsts.select(F.col("group").alias("own"), "first", F.coalesce(before, last).alias("before")), "first-of-group"
    )
    copies = (
        dealt.join(firsts, F.col("group") == F.col("own"))
        .filter(order.eqNullSafe(F.col("first")))
        .select(*docs.columns, F.col("before").alias("group"), F.lit(True).alias("copy"))
        .dropDuplicates(["group"])
    )
    inside = Window.partitionBy("group").orderBy("copy", F.col("doc_id").asc_nulls_last(), "version")
    return (
        dealt.withColumn("copy", F.lit(False)).unionByName(copies)
        .withColumn("next", F.lead(F.struct(*docs.columns)).over(inside))
        .withColumn("place", F.row_number().over(inside))
        .filter(~F.col("copy")).drop("copy")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its end replaced by the next one's start.

    The last quarter of each text gives way to as many characters from the
    start of the next document, in the order of doc_id.  Null texts count as
    empty.  Rows that repeat an id follow each other; other columns are
    ignored, and an empty table gives no row.  Returns ``(doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``,
    the last two being the likeness of the text's fingerprint to that of the
    edited text and of the next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = stored(lexicon(texts), "telling-terms")
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - cut), F.col("next.text").substr(F.lit(1), cut))
    about = F.struct(
        F.struct("doc_id", "version").alias("key"), F.struct("next.doc_id", "next.version").alias("after"),
        size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
    )
    rows = (
        with_successor(texts.select("doc_id", F.xxhash64("text").alias("version"), "text"))
        .withColumn("edited", edited)
        .select("group", "place", about.alias("about"), _terms(F.col("text")).alias("own"), _terms(F.col("edited")).alias("edited"))
    )
    prints = stored(fingerprints(rows, band), "term-fingerprints")
    following = prints.select(F.col("about.key").alias("key"), F.col("fingerprint").alias("next_fingerprint"))
    own, changed = F.col("fingerprint"), F.col("edited_fingerprint")
    return (
        prints.join(following.dropDuplicates(["key"]), F.col("about.after").eqNullSafe(F.col("key")))
        .select(
            "about.key.doc_id", "about.n_chars", "about.edited_sha256",
            as_text(own).alias("fingerprint"), as_text(changed).alias("edited_fingerprint"),
            likeness(own, changed).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive an edit."""
    return compare_edits(corpus_table(spark, base_dir, "documents"))
