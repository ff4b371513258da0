"""A brute-force model of the job rules in plain Python, used as the expected side of tests.

It is written independently of the Spark code: JSON is read with the standard library,
tokens are found with the ``regex`` module, and every aggregate is a loop over rows.
"""

from __future__ import annotations

import collections
import json

import regex

TOKEN = regex.compile(
    r"https?://\S+"
    r"|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    r"|[@#][\p{L}\p{N}_]+"
    r"|[\p{L}\p{N}_]+(?:['’-][\p{L}\p{N}_]+)*"
    r"|[:;=]-?[()DPp]"
    r"|[.!?]+"
    r"|\S",
    regex.V0,
)
WORD = regex.compile(r"[\p{L}\p{N}_]+(?:['’-][\p{L}\p{N}_]+)*")
EMOTICON = regex.compile(r"[:;=]-?[()DPp]")
TERM = regex.compile(r"[a-z]{3,}")
REPOST = regex.compile(r"(?:RT|via|from|retweet)\s+(@[\p{L}\p{N}_]+):")


def _as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def parse(raw: str):
    """(author, text, reason) for one archive line."""
    try:
        o = json.loads(raw)
    except ValueError:
        return None, None, "unparsable"
    if not isinstance(o, dict):
        return None, None, "unparsable"
    user = o.get("user")
    name = _as_text(user.get("screen_name")) if isinstance(user, dict) else None
    author = None if name is None else ("@EMPTYNAME" if name == "" else "@" + name)
    text = _as_text(o.get("text"))
    if author is None:
        return author, text, "no_author"
    if text is None:
        return author, text, "no_text"
    return author, text, None


def tokens(text: str):
    return [m.group(0) for m in TOKEN.finditer(text)]


def tag(token: str, lexicon: dict) -> str:
    if token[0] in "@#" and len(token) > 1:
        return token[0]
    if token.startswith(("http://", "https://")) or ("@" in token and token[0] != "@"):
        return "U"
    if EMOTICON.fullmatch(token):
        return "E"
    if token.isdecimal():
        return "$"
    if not WORD.fullmatch(token):
        return ","
    return lexicon.get(token.lower(), "N")


def terms(post_rows, lexicon: dict, stop: set, tags=("N", "V", "^")):
    """[(line_id, pos, author, term)] for readable posts."""
    out = []
    for line_id, raw in post_rows:
        author, text, reason = parse(raw)
        if reason is not None:
            continue
        for pos, tok in enumerate(tokens(text)):
            low = tok.lower()
            if tag(tok, lexicon) in tags and TERM.fullmatch(low) and low not in stop:
                out.append((line_id, pos, author, low))
    return out


def edges(term_rows):
    c = collections.Counter((a, t) for _, _, a, t in term_rows)
    return {(a, w): n for (a, w), n in c.items()}


def repost_chain(text: str):
    return [m.group(1) for m in REPOST.finditer(text)][::-1]


def split_edge_line(line: str):
    f = line.rstrip("\t").split("\t")
    if len(f) != 3:
        return None
    return f[0], f[1], int(f[2])


def posts_by_line(post_rows):
    """{line_id: (author, text, reason)}."""
    return {lid: parse(raw) for lid, raw in post_rows}


def saved_edge_rows(edge_rows):
    """[(line_id, author, word, weight)] for saved edge lines with three fields."""
    out = []
    for lid, line in edge_rows:
        parsed = split_edge_line(line)
        if parsed is not None:
            out.append((lid, *parsed))
    return out


def account_rows(account_lines):
    """[(line_id, account_id, handle)]."""
    out = []
    for lid, line in account_lines:
        f = line.split(" ")
        out.append((lid, f[0], "@" + f[1]))
    return out


def account_winners(account_lines):
    best = {}
    for lid, acc, handle in sorted(account_rows(account_lines)):
        best[handle] = acc
    return best


def topic_rows(lines):
    out = []
    for lid, line in lines:
        f = line.split("\t")
        out.append((lid, int(f[0]), [int(x) for x in f[1:]]))
    return out
