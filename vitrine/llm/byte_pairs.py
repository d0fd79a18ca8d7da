"""Byte-pair encoding and decoding with a lexicon of frequent words.

A text is split into pieces by the tokenizer's pattern.  Pieces that are frequent in the corpus are compiled, with
their ids, into a minimal acyclic automaton in which words share both their beginnings and their endings.  It is one
file that all workers of a machine map into memory.  A piece that it lacks is merged by the tokenizer's own rules, so
the ids are exact for any text.
"""

from __future__ import annotations

import json
import mmap
import struct
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.components import stored
from vitrine.session import shared_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 200_000
PORTION = 4_000_000
# Characters from which a piece may need the thorough way of encoding.
LONG = 1_000


class MergeRules:
    """Encodes any text as its tokenizer file defines; special strings become their own id."""

    def __init__(self, vocabulary: Vocabulary):
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)
        self.source = vocabulary.source
        self.thorough: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern runs out of stack on a run of about a million blanks
            if self.thorough is None:
                self.thorough = Tokenizer.from_str(self.source)
                self.thorough.no_truncation()
                self.thorough.no_padding()
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)

    def merge(self, piece: str) -> bytes:
        """The ids of one piece, which holds no special string."""
        return (array("I", self.fast.encode_ordinary(piece)) if len(piece) < LONG else self.encode(piece)).tobytes()


class Vocabulary:
    """A byte-level BPE tokenizer file: each id's bytes, and the special strings that are ids of their own."""

    def __init__(self, source: str):
        self.source = source
        data = json.loads(source)
        # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        plain = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.ranks = {bytes(plain[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in self.special}
        self.tokens = [b""] * (1 + max([*self.ranks.values(), *self.special.values()]))
        for token, i in [*self.ranks.items(), *((k.encode(), v) for k, v in self.special.items())]:
            self.tokens[i] = token

    def rules(self) -> MergeRules:
        return MergeRules(self)


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file that the Spark driver can open; workers get it by broadcast."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


@lru_cache(maxsize=1)
def _by_first_use(key: int, shared) -> tuple[Vocabulary, MergeRules]:
    return shared.value, shared.value.rules()


def encoder(shared) -> tuple[Vocabulary, MergeRules]:
    """The vocabulary of a broadcast variable and its merge rules, built once per worker."""
    return _by_first_use(id(shared.value), shared)


def build_lexicon(words: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Compile (word, output) pairs into one file.

    The words' minimal automaton is built word by word in sorted order: a state that no later word can change is
    replaced by an equal one if there is one.  Each edge counts the words before it, so the sum along a path is the
    word's number, and with it its output.
    """
    pairs = sorted(dict(words).items())
    register: dict[tuple, int] = {}
    edges: list[tuple] = []  # of finished states: final, then (byte, state) pairs
    counts: list[int] = []
    path: list[list] = [[False, []]]  # open states along the last word; the last edge's target is still open
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            final, out = path.pop()
            key = (final, *out)
            state = register.get(key)
            if state is None:
                state = register[key] = len(edges)
                edges.append(key)
                counts.append(final + sum(counts[x] for _, x in out))
            if path:
                path[-1][1].append((last[len(path) - 1], state))

    for word, _ in pairs:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(common + 1)
        path.extend([False, []] for _ in word[common:])
        path[-1][0], last = True, word
    close(0)
    first, labels, targets, skips, finals = array("i", [0]), bytearray(), array("i"), array("i"), array("i")
    for final, *out in edges:
        skip = int(final)
        for label, target in out:
            labels.append(label)
            targets.append(target)
            skips.append(skip)
            skip += counts[target]
        first.append(len(labels))
        finals.append(final)
    ends = array("i", [0])
    for _, output in pairs:
        ends.append(ends[-1] + len(output))
    labels += bytes(-len(labels) % 4)
    parts = [first, targets, skips, finals, ends]
    return struct.pack("7i", len(edges) - 1, len(labels), *map(len, parts)) + bytes(labels) + b"".join(map(bytes, parts)) + b"".join(x for _, x in pairs)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, n_labels, *sizes = struct.unpack_from("7i", self.data)
        view, at = memoryview(self.data), 28 + n_labels
        parts = []
        for size in sizes:
            parts.append(view[at : at + 4 * size].cast("i"))
            at += 4 * size
        self.first, self.targets, self.skips, self.finals, self.ends = parts
        self.outputs = at
        # A state and a byte give the number of an edge.
        states = np.repeat(np.arange(len(self.first) - 1), np.diff(np.asarray(self.first)))
        labels = np.frombuffer(self.data, np.uint8, len(states), 28)
        self.edges = {key: edge for edge, key in enumerate((states << 8 | labels).tolist())}

    def find(self, word: bytes) -> bytes | None:
        """The output of a word, or None if the lexicon lacks it."""
        state, number = self.root, 0
        for byte in word:
            edge = self.edges.get(state << 8 | byte)
            if edge is None:
                return None
            number += self.skips[edge]
            state = self.targets[edge]
        return self.data[self.outputs + self.ends[number] : self.outputs + self.ends[number + 1]] if self.finals[state] else None


class _Pieces(dict):
    """Ids of the lexicon's words seen so far and of other pieces seen lately, as bytes; merges what the lexicon lacks."""

    def __init__(self, lexicon: Lexicon, rules: MergeRules):
        super().__init__()
        self.lexicon, self.merge, self.frequent = lexicon, rules.merge, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) - len(self.frequent) > MEMO:
            self.clear()
            self.update(self.frequent)
        ids = self.lexicon.find(piece.encode())
        if ids is None:
            ids = self.merge(piece)
        else:
            self.frequent[piece] = ids
        self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _known_pieces(name: str, rules: MergeRules) -> _Pieces:
    """A worker's pieces for one published lexicon, kept from task to task."""
    return _Pieces(Lexicon(SparkFiles.get(name)), rules)


def _splitter(vocabulary: Vocabulary):
    """A function from a text to its pieces, special strings as (id,)."""
    split = regex.compile(PATTERN).findall
    if not vocabulary.special:
        return lambda text: [split(text)]
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
    return lambda text: [x if i % 2 else split(x) for i, x in enumerate(special.split(text))]


def frequent_pieces(docs: DataFrame, vocabulary: Vocabulary, size: int) -> list[str]:
    """The most frequent pieces over all texts, at most ``size``; of equally frequent ones, all or none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pieces = Counter(), _splitter(shared.value)
        for batch in batches:
            for text in batch["text"]:
                for part in pieces(text.as_py() or ""):
                    if isinstance(part, list):
                        counts.update(part)
                if len(counts) > MEMO:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    totals = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    totals = stored(totals, docs.sparkSession)
    # The counts that may stay: one row per distinct count, so the driver gets the lexicon's pieces and no others.
    more = Window.orderBy(F.desc("n"))
    kept = totals.groupBy("n").agg(F.count("*").alias("pieces")).select("n", F.sum("pieces").over(more).alias("so_far"))
    least = kept.filter(F.col("so_far") <= size).agg(F.min("n")).first()[0]
    return [] if least is None else [row["piece"] for row in totals.filter(F.col("n") >= least).select("piece").collect()]


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["piece", "n"])


def publish(spark: SparkSession, data: bytes) -> str:
    """Write a file to the shared folder and have every executor fetch it; returns its name for ``SparkFiles``."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_size: int = 50_000) -> DataFrame:
    """Every text's token ids, as the tokenizer file defines them: (doc_id, ids).

    ``docs`` needs (doc_id, text); other columns are ignored.  ``ids`` are little-endian unsigned 32-bit integers in one
    binary value.  Special strings in a text become their own id.  The ``lexicon_size`` most frequent pieces of all
    texts form the lexicon; its size changes the speed, not the ids.  A null text counts as empty and has no ids.
    Every input row gives one row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer)
    rules = vocabulary.rules()
    words = frequent_pieces(docs, vocabulary, lexicon_size)
    name = publish(spark, build_lexicon((x.encode(), rules.merge(x)) for x in words))
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rules = encoder(shared)
        split, ids = _splitter(own), _known_pieces(name, rules)
        for batch in batches:
            for rows in portions(batch, "text"):
                out = [b"".join([b"".join(map(ids.__getitem__, x)) if isinstance(x, list) else struct.pack("<I", own.special[x])
                                 for x in split(text or "")]) for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(out, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few megabytes of the column, so that what is made from it stays small."""
    start = size = 0
    for row, value in enumerate(batch[column]):
        size += value.as_buffer().size if value.is_valid else 0
        if size > PORTION:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts from token ids: adds ``text`` to (doc_id, ids).  Bytes that are no UTF-8 become U+FFFD; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.tokens.__getitem__
        for batch in batches:
            for rows in portions(batch, "ids"):
                texts = [b"".join(map(token, array("I", ids or b""))).decode("utf-8", "replace") for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
