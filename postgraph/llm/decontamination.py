"""Find benchmark items inside documents, up to a few edits.

An item may differ from its copy in a document by an edit budget.  Cut into one piece more
than the budget, at least one piece is unchanged.  So one scan of a document finds all exact
pieces of all items at once, and only around such a hit is the edit distance computed, with
Myers' bit-parallel search.

Items are handled in blocks of bounded size, each sent to all tasks; documents are read once
per block and never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.llm.text_arrays import text_bytes

#: Text of benchmark items in one block, which every task holds.
BLOCK_BYTES = 8 << 20

#: A-Z in lower case; other ASCII characters that are no letter or digit become spaces.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_text(text: bytes) -> str:
    """Words of a text in lower case, joined by single spaces; one character for each byte."""
    return b" ".join(text.translate(_PLAIN).split()).decode("latin-1")


def edit_distance_within(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Smallest edit distance of ``pattern`` to any part of ``text`` and where that part ends.

    None if it exceeds ``budget``.  Each text character updates a whole column of the distance
    matrix, held as the bits of two integers.
    """
    m = len(pattern)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = full, 0, m
    best = (m, 0) if m <= budget else None
    for j, c in enumerate(text):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = right_down | (full & ~((match | down) | right_up))
        down = right_up & (match | down)
        if distance <= budget and (best is None or distance < best[0]):
            best = (distance, j + 1)
    return best


class ItemIndex:
    """Exact pieces of a block of items, for a scan of any text."""

    def __init__(self, items: list[tuple[object, str]], budget_percent: int):
        import ahocorasick

        self.items, self.pieces = [], ahocorasick.Automaton()
        held: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = len(text) * budget_percent // 100
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                held.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, budget))
        for piece, places in held.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[object, int, int]]:
        """``item id, distance, end`` of each item that ``text`` holds, at its first place."""
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.pieces.iter(text):
            for item, offset in places:
                if item in found:
                    continue
                _, pattern, budget = self.items[item]
                start = end + 1 - length - offset
                if (item, start) in tried:
                    continue
                tried.add((item, start))
                low = max(0, start - budget)
                if text.startswith(pattern, max(0, start)) and start >= 0:
                    found[item] = (0, start + len(pattern))
                elif hit := edit_distance_within(pattern, text[low : start + len(pattern) + budget], budget):
                    found[item] = (hit[0], low + hit[1])
        return [(self.items[i][0], *hit) for i, hit in sorted(found.items())]


def _blocks(benchmark: DataFrame, item_id: str, text: str, min_words: int, min_bytes: int) -> Iterator[list[tuple[object, str]]]:
    """Plain items in blocks of about ``BLOCK_BYTES``; equal items are kept once with their smallest id."""
    items = benchmark.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(item_id).alias("id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        plain = [(r["id"], plain_text(r["text"].encode())) for r in rows]
        yield sorted((x for x in plain if x[1].count(" ") + 1 >= min_words or len(x[1]) >= min_bytes), key=lambda x: (str(x[0]), x[1]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", budget_percent: int = 5, min_words: int = 5, min_bytes: int = 24) -> DataFrame:
    """``doc_id, item_id, distance, end`` for each benchmark item that a document contains.

    Case, punctuation and white space don't count.  An item may differ by up to
    ``budget_percent`` of its length in edits; ``end`` is where it ends in the plain text.  Items
    with fewer than ``min_words`` words and ``min_bytes`` bytes of plain text identify nothing and
    are left out; the bytes count for scripts without spaces, where five words of Chinese take
    about 24.  Null and empty texts contain nothing; repeated rows are reported each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)[item_id]}, distance int, end int"
    types = [pa.int32(), pa.int32()]
    kind = benchmark.select(item_id).limit(0).toArrow().schema.field(0).type

    def search(items: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, budget_percent)
            for batch in batches:
                hits = [(i, *hit) for i, t in enumerate(text_bytes(batch.column("text"))) for hit in index.find(plain_text(t))]
                columns = list(zip(*hits)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], kind), *map(pa.array, columns[2:], types)],
                    ["doc_id", "item_id", "distance", "end"],
                )

        return run

    found = None
    for items in _blocks(benchmark, item_id, item_text, min_words, min_bytes):
        if items:
            part = rows.mapInArrow(search(items), schema)
            found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      budget_percent: int = 5, min_words: int = 5, min_bytes: int = 24) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""

    def clean(items: list[tuple[object, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, budget_percent)
            for batch in batches:
                texts = text_bytes(batch.column(batch.schema.get_field_index(text)))
                yield batch.filter(pa.array([not index.find(plain_text(t)) for t in texts], pa.bool_()))

        return run

    for items in _blocks(benchmark, item_id, item_text, min_words, min_bytes):
        if items:
            docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
