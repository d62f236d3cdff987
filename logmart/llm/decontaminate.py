"""Find passages of test questions and answers in documents with one Aho-Corasick scan."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
AUTOMATON_BYTES = 4 << 20
#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
FOUND = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def normalised(text: str | None) -> str:
    """The lower-cased words of a text, each between single spaces, as one character per UTF-8 byte."""
    words = (text or "").encode().translate(TO_WORDS).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def item_windows(items: list[tuple[str | None, str | None]], words: int = WINDOW_WORDS) -> dict[str, tuple[int, set]]:
    """Every run of ``words`` words of the items (id, text), with its length and the ids of the items that hold it.

    An item of fewer words, but not none, is one window.
    """
    found: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        parts = normalised(text).split(" ")[1:-1]
        for i in range(max(1, len(parts) - words + 1)) if parts else ():
            window = parts[i:i + words]
            found.setdefault(f" {' '.join(window)} ", (len(window), set()))[1].add(item_id)
    return found


_automata: dict[str, list[ahocorasick.Automaton]] = {}


def _built(search: str, blocks: list) -> list[ahocorasick.Automaton]:
    """The automata of one search, built once per Python worker."""
    if search not in _automata:
        _automata.clear()
        built = []
        for block in blocks:
            automaton = ahocorasick.Automaton()
            automaton.add_word("\n", None)  # never occurs in words, but an automaton needs an entry
            for window, value in block.value.items():
                automaton.add_word(window, value)
            automaton.make_automaton()
            built.append(automaton)
        _automata[search] = built
    return _automata[search]


def _scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, set]:
    """How many words a text has, which of them lie in a window, and the items found."""
    words = normalised(text)
    matches = list(automaton.iter(words)) if words else []
    if not matches:
        return max(0, words.count(" ") - 1), np.empty(0, dtype=np.int64), set()
    spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), dtype=np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in matches])
    change = np.zeros(len(spaces) + 1, dtype=np.int64)
    np.add.at(change, last - [length for _, (length, _) in matches], 1)
    np.add.at(change, last, -1)
    return len(spaces) - 1, np.flatnonzero(np.cumsum(change) > 0), {i for _, (_, items) in matches for i in items}


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of each unbroken run of hit words."""
    bounds = [m.span() for m in WORD.finditer(text.translate(LOWER))]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": bounds[run[0]][0], "end": bounds[run[-1]][1]} for run in runs if len(run)]


def _scanner(search: str, blocks: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _built(search, blocks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py()
                scans = [_scan(automaton, text) for automaton in automata]
                hit = np.unique(np.concatenate([h for _, h, _ in scans]))
                items = sorted(set().union(*(i for _, _, i in scans)) - {None})
                rows.append((doc_id.as_py(), scans[0][0], len(hit), items, _spans(text, hit) if len(hit) else []))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return work


def _search(benchmark: DataFrame, words: int) -> tuple[str, list]:
    """A name for the search, and its windows as broadcast blocks."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    blocks: list[dict] = [{}]
    size = 0
    for window, value in item_windows([tuple(i) for i in items], words).items():
        if size > AUTOMATON_BYTES:
            blocks.append({})
            size = 0
        blocks[-1][window] = value
        size += len(window)
    return uuid.uuid4().hex, [benchmark.sparkSession.sparkContext.broadcast(b) for b in blocks]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Scan documents (``doc_id, text``) for windows of benchmark items (``item_id, text``).

    Returns one row per document: ``doc_id, n_words, n_hit`` (words inside a
    found window), ``item_ids`` (distinct, sorted as text), ``spans`` (character
    offsets of the found passages in the original text) and ``contaminated``.
    Null texts have no words.  An item without an id is searched for but not
    listed.  Other columns are ignored.  The benchmark is a fixed set of test
    items and goes to every task; where its windows exceed ``AUTOMATON_BYTES``
    they are cut into several automata, and each text is scanned by all.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scanner(*_search(benchmark, words)), FOUND).withColumn("contaminated", F.col("n_hit") > 0)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    search, blocks = _search(benchmark, words)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _built(search, blocks)
        for batch in batches:
            clean = [not any(next(a.iter(words), None) for a in automata) for words in map(normalised, (t.as_py() for t in batch["text"]))]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages in the documents table, with the found items as a count and a digest."""
    found = find_benchmark_passages(spark.read.parquet(f"{source}/documents.parquet"),
                                    spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
