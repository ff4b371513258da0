"""Regular expressions (Java syntax, run by Spark's regexp functions).

None uses look-around, so the same patterns also run in engines with RE2-style regexes.
"""

# A term: the whole value is three or more ASCII lower-case letters.  \A and \z anchor at
# the very ends (``$`` would also accept a trailing newline).
RX_TERM = r"\A[a-z]{3,}\z"

# A repost credit: RT, via, from or retweet, white space, a handle (letters, digits or
# underscores) and a colon.  Case-sensitive, the colon is required, and there is no word
# boundary on the left.  Group 1 is the handle with its @.
RX_REPOST = r"(?:RT|via|from|retweet)[\s\p{Z}\x85]+(@[\p{L}\p{N}_]+):"

# The token forms, tried in this order at each position; the first that matches wins and
# takes its longest match.  White space separates tokens and is dropped.
TOKEN_URL = r"https?://[^\s\p{Z}\x85]+"
TOKEN_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
TOKEN_TAGGED = r"[@#][\p{L}\p{N}_]+"
TOKEN_WORD = r"[\p{L}\p{N}_]+(?:['’-][\p{L}\p{N}_]+)*"
TOKEN_EMOTICON = r"[:;=]-?[()DPp]"
TOKEN_PUNCT_RUN = r"[.!?]+"
TOKEN_OTHER = r"[^\s\p{Z}\x85]"

TOKEN_FORMS = (TOKEN_URL, TOKEN_EMAIL, TOKEN_TAGGED, TOKEN_WORD, TOKEN_EMOTICON, TOKEN_PUNCT_RUN, TOKEN_OTHER)

RX_TOKEN = "|".join(TOKEN_FORMS)


def full_match(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match a whole value."""
    return r"\A(?:" + pattern + r")\z"
