"""Per-archive edges, coverage of the saved lists and trending words against brute-force answers."""

import collections
import datetime
import json

from postgraph.plans import queries as Q
from tests import model, tables


def _terms(base):
    lines = tables.rows(base, "post_lines", "line_id, archive, raw")
    found = model.terms([(i, raw) for i, _, raw in lines], tables.lexicon(base), tables.stop(base))
    return {i: (archive, raw) for i, archive, raw in lines}, found


def test_edges_and_coverage_by_archive(spark, small_dir):
    lines, terms = _terms(small_dir)
    want = collections.Counter((lines[i][0], a, w) for i, _, a, w in terms)
    got = {(r.archive, r.author, r.word): r.weight for r in Q.author_word_edges_by_archive(spark, small_dir).collect()}
    assert got == want

    authors, words = ({n for (n,) in tables.rows(small_dir, t, "name")} for t in ("author_list", "word_list"))
    expected = {}
    for archive in {a for a, _ in lines.values()}:
        own = {(a, w): n for (x, a, w), n in want.items() if x == archive}
        total, covered = sum(own.values()), sum(n for (a, w), n in own.items() if a in authors and w in words)
        expected[archive] = (total, covered, len({w for _, w in own} - words), len({a for a, _ in own} - authors), covered / total if total else None)
    assert {r.archive: tuple(r)[1:] for r in Q.saved_model_coverage(spark, small_dir).collect()} == expected


def test_trending_words(spark, small_dir):
    lines, terms = _terms(small_dir)
    daily = collections.Counter()
    for i, _, _, word in terms:
        try:
            created = datetime.datetime.strptime(json.loads(lines[i][1])["created_at"], "%a %b %d %H:%M:%S %z %Y")
        except (KeyError, TypeError, ValueError):
            continue
        daily[created.astimezone(datetime.UTC).date(), word] += 1
    first, want = min(d for d, _ in daily), {}
    for day in {d for d, _ in daily if (d - first).days >= 7}:
        rows = []
        for (d, word), n in daily.items():
            if d == day:
                before = sum(daily.get((day - datetime.timedelta(k), word), 0) for k in range(1, 8))
                rows.append((-7 * (n + 1) / (before + 7), word, n, before))
        for rank, (growth, word, n, before) in enumerate(sorted(rows)[:20], 1):
            want[day, rank] = (word, n, before, -growth)
    assert {(r.day, r.rank): tuple(r)[2:] for r in Q.trending_words(spark, small_dir).collect()} == want
