import random

from pyspark.sql import functions as F

from postgraph.llm.fingerprints import as_hex, count_near, fingerprint, likeness, near_fingerprints


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.p for r in rows.withColumn("p", fingerprint(F.col("text"))).orderBy("id").collect()]


def test_equal_words_give_equal_prints_and_edits_few_bits(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(400)]
    other = [f"w{rng.randrange(5000)}" for _ in range(400)]
    text, edited, unrelated = " ".join(words), " ".join(words[:380] + other[:20]), " ".join(other)
    a, same, b, c, *empty = prints(spark, [text, "  " + text.upper().replace(" ", "\n\t") + " ", edited, unrelated, None, "", " \n"])
    assert a == same and empty == [0, 0, 0]
    apart = lambda x, y: ((x ^ y) & ((1 << 64) - 1)).bit_count()
    assert apart(a, b) < 14 < 20 < apart(a, c)


def test_votes_are_counted_over_the_whole_of_a_long_text(spark):
    # 40,000 words of one kind outvote 200 of another wherever these stand.
    a, b, c = prints(spark, ["left " * 40_000, "left " * 40_000 + "right " * 200, "right " * 200 + "left " * 40_000])
    assert a == b == c


def test_search_finds_every_fingerprint_within_the_radius_once(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = base + [x ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, 7))) for x in base for _ in range(20)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(x),) for x in values] + [(None,), (signed(base[0]),)], "fingerprint bigint")
    queries = spark.createDataFrame([(signed(x),) for x in base] * 2, "fingerprint bigint")
    for radius in (0, 3):
        found = [(r.fingerprint, r.near) for r in near_fingerprints(queries, table, radius).collect()]
        expected = {(signed(a), signed(b)) for a in base for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(set(found)) and set(found) == expected
    counts = {r.fingerprint: r.n_near for r in count_near(table, queries).collect()}
    everything = values + [base[0]]
    assert counts == {signed(a): sum((a ^ b).bit_count() <= 3 for b in everything) for a in base}


def test_likeness_and_hex(spark):
    row = spark.range(1).select(likeness(F.lit(0), F.lit(-1)).alias("none"), likeness(F.lit(5), F.lit(5)).alias("all"), as_hex(F.lit(255).cast("bigint")).alias("hex")).first()
    assert (row.none, row.all, row.hex) == (0.0, 1.0, "00000000000000ff")
