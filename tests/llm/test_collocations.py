import collections
import random
import re

import pytest

from postgraph.llm.collocations import collocations, phrase_counts


def model(rows, min_count, top):
    """The same rules by plain counting."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if a >= min_count and len(p) > 1}
        held = {p for q, n in frequent.items() if len(q) == 3 for p in (q[:2], q[1:]) if 2 * n >= c[p]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["Über", "new", "york", "city", "of", "the", "a,", "b.", "c\t", "ß", "New", "éa"] + [f"w{i}" for i in range(30)]
    texts = [(" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(0, 60))), rng.choice(["en", "de", None])) for _ in range(300)]
    return texts + [texts[0]] * 40 + [(None, "en"), ("", "fr"), (" \t ", "de"), ("x  y\tz " * 3000, "en"), ("lone", "fr")]


@pytest.mark.parametrize("shards, log_bits", [(1, 16), (3, 16), (4, 6)])
def test_equals_plain_counting_with_any_shards_and_a_full_filter(spark, rows, shards, log_bits):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int")
    found = sorted(tuple(r) for r in collocations(docs, min_count=5, top=40, shards=shards, log_bits=log_bits).collect())
    assert found == model(rows, 5, 40)


def test_no_rows_and_no_words(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert phrase_counts(empty, log_bits=10).count() == 0
    blank = spark.createDataFrame([(None, None)], "text string, lang string")
    assert [tuple(r) for r in phrase_counts(blank, log_bits=10).collect()] == [("und", "", 0)]
    assert collocations(blank, log_bits=10).count() == 0
