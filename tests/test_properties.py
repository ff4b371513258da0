"""Randomized checks of the tokenizer, tagger and id numbering against plain Python."""

import gzip
import os
import random
import tempfile
from postgraph.operators import text as X
from postgraph.sources import lines as L
from tests import model

# Made-up fragments mixing every token form with awkward neighbours.
PIECES = ["word", "Word", "WORD", "don't", "it’s", "re-do", "a-", "-b", "x'", "@user", "@", "#tag", "#", "http://a.b/c",
          "https://x.y", "http:/", "me@mail.com", "a@b", ":)", ";-(", "=D", ":p", ":", "...", "!?", "!", "?", ".", ",", "(",
          "café", "naïve", "ß", "é", "1234", "12ab", "١٢", "_", "__init__", "🙏", "❤️", "é", "RT", "via", "from", "rt"]


def _texts(seed, n=300):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = [rng.choice(PIECES) for _ in range(rng.randint(0, 12))]
        seps = [rng.choice(["", " ", "  ", "\t", "\n"]) for _ in parts]
        out.append("".join(p + s for p, s in zip(parts, seps)))
    return out


def test_tokenizer_and_tagger_match_model(spark):
    texts = _texts(7)
    lexicon = {"word": "V", "cafe": "N", "rt": "D", "via": "P"}
    posts = spark.createDataFrame([(i, "@t", t) for i, t in enumerate(texts)], "line_id long, author string, text string")
    lex = spark.createDataFrame(list(lexicon.items()), "word string, tag string")
    got = {(r.line_id, r.pos): (r.token, r.tag) for r in X.tag_tokens(X.tokenize_posts(posts), lex).collect()}
    want = {(i, p): (tok, model.tag(tok, lexicon)) for i, t in enumerate(texts) for p, tok in enumerate(model.tokens(t))}
    assert got == want
    for i, t in enumerate(texts):
        joined = "".join(tok for (line, _), (tok, _) in sorted(got.items()) if line == i)
        assert joined == "".join(t.split())


def test_read_lines_reads_compressed_files(spark):
    root = tempfile.mkdtemp(prefix="postgraph-gz-test-")
    lines = [f"line {i}" for i in range(50)] + ["", "last"]
    with gzip.open(os.path.join(root, "part-00000.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(root, "part-00001"), "w", encoding="utf-8") as fh:
        fh.write("after\n")
    got = [r.line for r in L.read_lines(spark, root).orderBy("line_id").collect()]
    assert got == lines + ["after"]
