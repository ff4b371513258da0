"""Strict JSON field access, duplicates and arrival times."""

import collections
import os
import datetime
import json

from postgraph.plans import queries as Q
from tests import model, tables


def _raw(base):
    return tables.rows(base, "post_lines", "line_id, raw")


def _obj(raw):
    try:
        o = json.loads(raw)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _int(v, bits):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _created(raw):
    o = _obj(raw)
    c = o.get("created_at") if o else None
    if not isinstance(c, str):
        return None
    try:
        return datetime.datetime.strptime(c, "%a %b %d %H:%M:%S %z %Y").astimezone(datetime.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_archive_quality(spark, odd_dir):
    rows = tables.rows(odd_dir, "post_lines", "line_id, archive, raw")
    want = {}
    for _, archive, raw in rows:
        author, _, reason = model.parse(raw)
        e = want.setdefault(archive, [0, 0, 0, 0, 0, set()])
        e[0] += 1
        e[1] += reason is None
        e[2] += reason == "unparsable"
        e[3] += reason == "no_author"
        e[4] += reason == "no_text"
        if author is not None:
            e[5].add(author)
    got = {r.archive: (r.n_lines, r.n_posts, r.n_unparsable, r.n_no_author, r.n_no_text, r.n_authors)
           for r in Q.archive_quality(spark, odd_dir).collect()}
    assert got == {a: (*v[:5], len(v[5])) for a, v in want.items()}
