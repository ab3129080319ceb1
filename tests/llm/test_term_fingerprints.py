"""Term fingerprints against a plain version in Python."""

import hashlib
import random
from collections import Counter

import pytest
import regex
import xxhash

from adscope.llm import term_fingerprints

SUBSETS = term_fingerprints.SUBSETS


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def _terms(text):
    return {_signed(xxhash.xxh64_intdigest(w, seed=42)) for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w}


def _chained(terms):
    seed = 42
    for t in sorted(terms):
        seed = xxhash.xxh64_intdigest(t.to_bytes(8, "little", signed=True), seed=seed)
    return seed


def _hashes(terms):
    parts = [[t for t in terms if t % SUBSETS == i] for i in range(SUBSETS)]
    return [f"{_signed(_chained(p)) % (1 << 16):04x}" if p else "" for p in parts]


def _fingerprint(text, band):
    terms = _terms(text) & band
    level = max(0, (len(terms) // SUBSETS).bit_length() - 1)
    thin = [[t for t in terms if ((t % (1 << 64)) >> 8) % (1 << n) == 0] for n in (level, level + 1)]
    whole = _hashes(terms) if terms else [f"{_chained(_terms(text)):X}"]
    return level, whole, _hashes(thin[0]), _hashes(thin[1])


def _text(fingerprint):
    return ":".join([str(fingerprint[0]), *(".".join(part) for part in fingerprint[1:])])


def _likeness(a, b):
    if a == b:
        return 1.0
    level = max(a[0], b[0])
    if min(a[0], b[0]) < level - 1:
        return 0.0
    pairs = [p for p in zip(*(x[2 + level - x[0]] for x in (a, b))) if p != ("", "")]
    return (sum(p == q for p, q in pairs) + (a[1] == b[1])) / (len(pairs) + 1)


@pytest.fixture(scope="module")
def texts():
    # Made-up texts of very different lengths, some equal, empty or without telling words; one id is far off.
    rng = random.Random(5)
    made = [" ".join(f"Wörd{int(rng.paretovariate(0.6)) % 9_000}" for _ in range(rng.choice([3, 40, 400, 4_000]))) for _ in range(60)]
    made += [made[3], made[3], "", "", "wörd1", "...", "\U0001F600 wörd1 \U0001F600"]
    return dict(zip([*range(5, 5 + len(made) - 1), 1 << 50], made))


def test_all_telling_terms_count_and_edits_are_compared(spark, texts, monkeypatch):
    monkeypatch.setattr(term_fingerprints, "_TOGETHER", 1)
    monkeypatch.setattr(term_fingerprints, "_RANGES", 7)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    counts = Counter(t for text in texts.values() for t in _terms(text))
    band = {t for t, n in counts.items() if n * term_fingerprints.RAREST >= len(texts)
            and n <= max(1, len(texts) // term_fingerprints.COMMONEST)}
    order = sorted(texts)
    want = {}
    for doc, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc], len(texts[doc]) // 4
        edited = text[: len(text) - cut] + texts[after][:cut]
        own, changed, following = (_fingerprint(t, band) for t in (text, edited, texts[after]))
        want[doc] = (
            len(text), hashlib.sha256(edited.encode()).hexdigest(), _text(own), _text(changed),
            pytest.approx(_likeness(own, changed)), pytest.approx(_likeness(own, following)),
        )
    for limit in (term_fingerprints._BROADCAST_TERMS, 0):
        monkeypatch.setattr(term_fingerprints, "_BROADCAST_TERMS", limit)
        found = term_fingerprints.compare_edits(table).collect()
        assert len(found) == len(want) and {r[0]: tuple(r)[1:] for r in found} == want


def test_a_small_change_of_a_long_text_changes_its_fingerprint(spark):
    words = [f"term{i}" for i in range(5_000)]
    rows = [(0, " ".join(words))]
    for k in range(1, 12):
        changed = words.copy()
        changed[k * 400 : k * 400 + 100] = [f"other{k}x{i}" for i in range(100)]
        rows.append((k, " ".join(changed)))
    # Other texts, so that the words above are not too common.
    rows += [(k, f"filler{k}") for k in range(100, 300)]
    found = term_fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("doc_id < 12").select("fingerprint").distinct().count() == 12
