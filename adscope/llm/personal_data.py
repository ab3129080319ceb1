"""Personal data in texts, and the words that would reveal it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table, stored

MIN_DISCLOSURE = 0.9
# Texts that each term is taken to have beyond those seen, with values as frequent
# there as anywhere.
SMOOTHING = 0.5
CONTEXT_CHARS = 80
# Texts are cut into parts of this length to find what stands around a value.
_PART_CHARS = 4_096

# Patterns of protected values, in the order in which spans are listed.  They
# try each run of characters once, from its start or from the end of the match
# before, and repeat groups without backtracking, so long runs take linear time.
# Numbers too short for a card are no match, so that pages of figures have none.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the weighted digit sum divides by ten."""
    each = F.split(F.reverse(digits), "")

    def add(total: Column, i: Column) -> Column:
        d = F.element_at(each, i).cast("int") * (2 - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match is a value of its kind, beyond fitting the pattern."""
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """All matches of ``pattern`` with their places in code points.

    Their places follow from the lengths of the matches and of what is between.
    Matches are placed in groups, as many as each has members, since adding to
    a list copies it: so a text with very many matches takes little more time.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")),
    )

    def length(piece: Column) -> Column:
        return piece["gap"] + F.length(piece["found"])

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["found"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["found"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span.cast(_SPAN))).alias("spans"))

    def place_group(group: Column, at: Column) -> Column:
        none = F.struct(at.alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))
        return F.aggregate(group, none, place)["spans"]

    def in_groups(matched: Column) -> Column:
        members = F.greatest(F.ceil(F.sqrt(F.size(matched))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), members - 1), lambda i: F.slice(matched, i * members + 1, members))

    def placed(groups: Column) -> Column:
        def go_on(starts: Column, group: Column) -> Column:
            end = F.aggregate(group, F.element_at(starts, -1), lambda at, piece: at + length(piece))
            return F.concat(starts, F.array(end))

        starts = F.aggregate(groups, F.array(F.lit(0)), go_on)
        return F.flatten(F.zip_with(groups, F.slice(starts, F.lit(1), F.size(groups)), place_group))

    matched = F.filter(pieces, lambda p: p["found"].isNotNull())
    return _with(_with(matched, in_groups), placed)


def _protected(text: Column) -> Column:
    """Spans of all protected values of a text, by kind and then by place."""
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    may_have = {"email": text.contains("@"), "phone": text.contains("+")}

    def of_kind(kind: str, pattern: str) -> Column:
        valid = F.filter(spans_of(text, kind, F.lit(pattern)), lambda s: _holds(kind, s["value"]))
        return F.when(may_have.get(kind, F.lit(True)), valid).otherwise(none)

    return F.concat(*[of_kind(kind, pattern) for kind, pattern in PATTERNS.items()])


def _terms(text: Column) -> Column:
    """Distinct lower-case words of three letters or more."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def _key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("version")]


def revealing_terms(docs: DataFrame, spans: DataFrame, min_disclosure: float) -> DataFrame:
    """Uses of terms that reveal a protected value: ``(doc_id, version, terms)``.

    A term's disclosure of a value is the share of the value's information,
    ``-log p(value)``, that is gained by seeing the term: one if the value is
    certain then, zero if it is as likely as before.  Probabilities are shares
    of different texts, smoothed by SMOOTHING, so a rare value counts like a
    frequent one.  Terms count as used with a value within CONTEXT_CHARS of
    it.  Texts in which both stand in equal surroundings count as one, so
    copies of a passage prove no more than the passage.
    """
    mentions = spans.select("version", F.explode("near").alias("m"))
    values = mentions.groupBy("m.value").agg(F.count_distinct("version").alias("with_value"))
    pairs = (
        mentions.select(
            "version", F.col("m.value").alias("value"), F.xxhash64("m.around").alias("around"),
            F.explode(_terms(F.col("m.around"))).alias("term"),
        )
        .groupBy("term", "value")
        .agg(F.count_distinct("around").alias("contexts"), F.count_distinct("version").alias("together"))
    )
    pairs = stored(pairs.join(values, "value"), "terms-near-values")
    # Each copy of a text counts for its share.  Only copied texts are listed.
    copies = stored(
        spans.groupBy("version").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "copied-texts"
    )
    words = docs.select(*_key(), _terms(F.col("text")).alias("terms"))
    with_term = (
        words.join(copies, "version", "left")
        .select(F.explode("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
        .groupBy("term").agg(F.round(F.sum("share")).alias("with_term"))
    )
    total = spans.select("version").distinct().count()
    before = F.col("with_value") / F.lit(float(max(total, 1)))
    seen = F.least("contexts", "together")
    without = F.greatest(F.col("with_term") - F.col("together"), F.lit(0.0))
    after = (seen + SMOOTHING * before) / (seen + without + SMOOTHING)
    # A stored table of known size, so Spark sends the terms to the documents'
    # words if they are few, and only else moves the words.
    strong = stored(
        pairs.join(with_term, "term")
        .filter((before < 1) & (1 - F.log(after) / F.log(before) >= min_disclosure))
        .select("term").distinct(),
        "strong-terms",
    )
    return words.select("doc_id", "version", F.explode("terms").alias("term")).join(strong, "term").groupBy(
        "doc_id", "version"
    ).agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """Spans of personal data in every whole text: ``(doc_id, version, spans)``.

    Protected values are e-mail and IP addresses, payment cards and telephone
    numbers.  To them come terms that reveal a protected value by how they
    occur with it in the corpus (see ``revealing_terms``), wherever they stand
    and no protected value does.  Spans are listed by kind, terms last, then by
    start; places are in code points and the end is exclusive.

    Null and empty texts have no spans.  Repeated rows stay repeated, null ids
    are kept, other columns are ignored.  ``version`` is a hash of the text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select(*_key(), "text", _protected(F.col("text")).alias("spans"))

    def around(s: Column) -> Column:
        def cut(start: Column, length: Column) -> Column:
            part = F.floor(start / _PART_CHARS).cast("int")
            near = F.concat(*[F.coalesce(F.get("parts", part + i), F.lit("")) for i in (0, 1)])
            return near.substr(start % _PART_CHARS + 1, length)

        before = cut(F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), F.least(s["start"], F.lit(CONTEXT_CHARS)))
        after = cut(s["end"], F.lit(CONTEXT_CHARS))
        # Words that the borders of the surroundings may have cut are left out.
        whole = F.concat(F.regexp_replace(before, r"^\p{L}+", ""), F.lit(" "), F.regexp_replace(after, r"\p{L}+$", ""))
        return F.struct(F.lower(s["value"]).alias("value"), whole.alias("around"))

    base = stored(
        found.withColumn("parts", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PART_CHARS}}}"), F.lit(0))).select(
            "doc_id", "version", "spans", F.transform("spans", around).alias("near")
        ),
        "protected-values",
    )
    terms = stored(revealing_terms(docs, base, min_disclosure), "revealing-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    named = terms.toDF("of_id", "of_version", "terms")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    extra = (
        docs.select(*_key(), "text").join(named, same).dropDuplicates(["of_id", "of_version"])
        .select("of_id", "of_version", spans_of(F.col("text"), TERM, pattern).alias("extra"))
    )
    free = F.filter(
        F.coalesce("extra", F.expr(f"cast(array() as array<{_SPAN}>)")),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    return base.join(extra, same, "left").select("doc_id", "version", F.concat("spans", free).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span by its kind in brackets; other columns stay as they are.

    ``spans`` is the result of ``find_personal_data`` on the same documents.
    Where spans overlap, the first one is replaced with what it covers.
    """
    found = spans.dropDuplicates(["doc_id", "version"]).select(
        F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"),
        F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("found"),
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    text = F.col("text")

    def replace(state: Column, s: Column) -> Column:
        gap = text.substr(state["at"] + 1, s["start"] - state["at"])
        new = F.struct(s["end"].alias("at"), F.concat(state["out"], gap, F.lit("["), s["kind"], F.lit("]")).alias("out"))
        return F.when(s["start"] >= state["at"], new).otherwise(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("found", start, replace, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return rows.join(found, same, "left").select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(corpus_table(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
