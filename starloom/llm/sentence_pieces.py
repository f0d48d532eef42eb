"""SentencePiece encoding and decoding of documents of any length, by a max-plus scan.

Encodes with byte-pair models exactly as the model does. Documents of up to
``CHUNK`` characters are one chunk. Longer ones are cut at fixed places, also
within words, and their chunks are encoded side by side.

What a cut needs to know is which piece lies across it or ends at it: its state. A
row of pieces is the model's encoding if every two neighbours are themselves the
encoding of their joined text. Such neighbours score 0 and all others minus
infinity. That makes a chunk a matrix, from the state at its start to the state at
its end. Multiplying matrices with maximum for sum and sum for product is
associative: a block's matrices are multiplied first, then those of the blocks,
which gives the states between blocks, then those within. With its two states known, every
chunk spells its own pieces. Only the words at its ends take part in this; words
that lie within a chunk never depend on others.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import text_slices
from starloom.session import materialize

#: Characters of a document, or of a part of one, that one step encodes.
CHUNK = 32_768
#: Chunks whose matrices one task multiplies.
BLOCK = 256
SPACE = "▁"
NEVER = -np.inf


class Pieces:
    """The vocabulary of a model file and the rules of its encoding."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=path)
        if m.normalize("a") != SPACE + "a" or m.normalize(" a  b ") != f"{SPACE * 2}a{SPACE * 2}b{SPACE}":
            raise ValueError("only models that put a space before the text and keep all others are supported")
        ids = range(m.get_piece_size())
        normal = [i for i in ids if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.score = {m.id_to_piece(i): (m.get_score(i), i) for i in normal}
        self.longest = max(map(len, self.score))
        self.byte = {int(m.id_to_piece(i)[3:5], 16): i for i in ids if m.is_byte(i)}
        self.text = [b""] * len(ids)
        for piece, (_, i) in self.score.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.text[i] = bytes([value])
        self.text[m.unk_id()] = " ⁇ ".encode()
        self.neighbours = lru_cache(maxsize=1 << 16)(lambda a, b: self.merged(a + b) == [x for x in (a, b) if x])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: of all neighbours that form a piece, the best are joined first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, (NEVER,))[0], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """All pieces, as start and end, that hold the last character before a cut. These are its states."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(len(text), a + self.longest) + 1)
                if b == a + 1 or text[a:b] in self.score] or [(0, 0)]

    def spread(self, text: str, begun: dict[tuple[int, int], int], stop: int) -> dict[int, dict[int, tuple[int, int]]]:
        """Pieces that can follow those ``begun``, by end and start, up to the first that end at ``stop`` or later.

        Each has the set of the begun ones that lead to it, as bits, and the start of the piece before it.
        """
        found: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        for (a, b), origin in begun.items():
            found[b][a] = origin, -1
        for at in range(min(b for _, b in begun), stop):
            for end in range(at + 1, min(len(text), at + self.longest) + 1) if at in found else ():
                piece, origins, before = text[at:end], 0, -1
                if end == at + 1 or piece in self.score:
                    for start, (origin, _) in found[at].items():
                        if self.neighbours(text[start:at], piece):
                            origins, before = origins | origin, start
                if origins:
                    found[end][at] = origins, before
        return found

    def spell(self, text: str, begun: tuple[int, int], last: tuple[int, int] | int) -> list[int]:
        """Ids of the pieces after ``begun`` up to the piece ``last``, or up to the piece that ends there."""
        found = self.spread(text, {begun: 1}, last if isinstance(last, int) else last[1])
        start, end = last if isinstance(last, tuple) else (next(iter(found[last])), last)
        out: list[int] = []
        while (start, end) != begun:
            piece = text[start:end]
            ids = [self.score[piece][1]] if piece in self.score else [self.byte[x] for x in piece.encode("utf-8", "surrogatepass")] \
                if self.byte else [self.model.unk_id()]
            out = ids + out
            start, end = found[end][start][1], start
        return out

    @staticmethod
    def words(text: str, first: int, last: int) -> tuple[int, int] | None:
        """Where the first and the last word begin that begin between two cuts."""
        begins = lambda i: text[i] == SPACE and (i == 0 or text[i - 1] != SPACE)
        start = next((i for i in range(first, last) if begins(i)), None)
        return None if start is None else (start, next(i for i in range(last - 1, first - 1, -1) if begins(i)))

    def transfer(self, behind: str, chunk: str, ahead: str) -> np.ndarray:
        """Per state at the chunk's start and at its end: 0 if pieces lead from one to the other, else minus infinity."""
        text, first, last = behind + chunk + ahead, len(behind), len(behind + chunk)
        entries, exits = self.covering(text, first), self.covering(text, last)
        bits, words = {e: 1 << i for i, e in enumerate(entries)}, self.words(text, first, last)
        if words:
            into = self.spread(text[:words[0]], bits, words[0])[words[0]].values()
            into = reduce(int.__or__, (origins for origins, _ in into), 0)
            out = self.spread(text, {(words[1], words[1]): 1}, last)
            reached = [into if a in out[b] else 0 for a, b in exits]
        else:
            out = self.spread(text, bits, last)
            reached = [out[b].get(a, (0, 0))[0] for a, b in exits]
        return np.array([[0.0 if r >> i & 1 else NEVER for r in reached] for i in range(len(entries))], np.float32)

    def between(self, behind: str, chunk: str, ahead: str, entry: int, leave: int) -> list[int]:
        """Ids of the pieces that begin in a chunk, given the states at its ends."""
        text, first, last = behind + chunk + ahead, len(behind), len(behind + chunk)
        begun, final = self.covering(text, first)[entry], self.covering(text, last)[leave]
        words = self.words(text, first, last)
        if not words:
            return self.spell(text, begun, final)
        whole = text[words[0] + 1:words[1]].replace(SPACE, " ")
        return [*(self.spell(text[:words[0]], begun, words[0]) if begun[1] < words[0] else []),
                *(self.model.encode(whole) if words[0] < words[1] else []), *self.spell(text, (words[1], words[1]), final)]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of two matrices."""
    return (a[:, :, None] + b[None]).max(1)


def best_states(matrices: list[np.ndarray], first: int, last: int | None) -> list[int]:
    """The states before, between and after a row of matrices, from ``first`` to ``last`` (null: the best)."""
    upto = [np.where(np.arange(len(matrices[0])) == first, 0.0, NEVER)]
    for m in matrices:
        upto.append((upto[-1][:, None] + m).max(0))
    states = [int(np.argmax(upto[-1])) if last is None else last]
    for before, m in zip(upto[-2::-1], matrices[::-1]):
        states.append(int(np.argmax(before + m[:, states[-1]])))
    return states[::-1]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _long_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids of documents that are worked on in chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pieces(model)
        for batch in text_slices(batches, 2):
            for key, name, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = p.model.normalize(text)
                at = range(0, len(text), CHUNK)
                yield pa.record_batch({
                    "key": pa.array([key] * len(at)), "doc_id": pa.array([name] * len(at), pa.int64()), "place": list(range(len(at))),
                    "behind": [text[max(0, i - p.longest):i] for i in at], "chunk": [text[i:i + CHUNK] for i in at],
                    "ahead": [text[i + CHUNK:i + CHUNK + p.longest] for i in at]})

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pieces(model)
        for b in text_slices(batches, "chunk"):
            found = [p.transfer(*r) for r in zip(*(c.to_pylist() for c in b.columns[2:]))]
            yield pa.record_batch([*b.columns[:2], pa.array([len(m) for m in found]), pa.array([m.tobytes() for m in found])],
                                  ["key", "place", "states", "matrix"])

    def matrices(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(m, np.float32).reshape(n, -1) for n, m in zip(table["states"].to_pylist(), table["matrix"].to_pylist())]

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        m = reduce(product, matrices(table))
        return pa.table({"key": table["key"][:1], "block": table["block"][:1], "states": [len(m)], "matrix": [m.tobytes()]})

    def between_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        states = best_states(matrices(table), 0, None)
        return pa.table({"key": table["key"], "block": table["block"], "first": states[:-1], "last": states[1:]})

    def within_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        states = best_states(matrices(table), table["first"][0].as_py(), table["last"][0].as_py())
        return pa.table({"key": table["key"], "place": table["place"], "entry": states[:-1], "leave": states[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pieces(model)
        for b in text_slices(batches, "chunk"):
            ids = [p.between(*r) for r in zip(*(c.to_pylist() for c in b.columns[3:]))]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(ids, pa.list_(pa.int32()))], ["key", "doc_id", "place", "ids"])

    chunks = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    parts = ("behind", "chunk", "ahead")
    chunks = materialize(chunks.mapInArrow(cut, "key long, doc_id long, place long, behind string, chunk string, ahead string")
                         .repartition("key", "place"), "piece_chunks")
    found = chunks.select("key", "place", *parts).mapInArrow(transfer, "key long, place long, states long, matrix binary")
    found = materialize(found.withColumn("block", F.expr(f"place div {BLOCK}")), "piece_matrices")
    blocks = found.groupBy("key", "block").applyInArrow(multiply, "key long, block long, states long, matrix binary")
    ends = blocks.groupBy("key").applyInArrow(between_blocks, "key long, block long, first long, last long")
    states = found.join(ends, ["key", "block"]).groupBy("key", "block").applyInArrow(within_blocks, "key long, place long, entry long, leave long")
    ids = (chunks.join(states, ["key", "place"]).select("key", "doc_id", "place", *parts, "entry", "leave")
           .mapInArrow(trace, "key long, doc_id long, place long, ids array<int>"))
    return (ids.groupBy("key").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("parts"))
            .select("doc_id", F.flatten(F.col("parts.ids")).alias("ids")))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ``ids`` of every row of ``docs``. Null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pieces(model)
        for b in text_slices(batches, 1):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(p.encode(b.column(1).to_pylist()), pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = F.length("text") <= CHUNK
    return rows.where(short).mapInArrow(run, "doc_id long, ids array<int>").unionByName(_long_documents(rows.where(~short), model))


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, as the ids spell it.

    That is the text encoded, but for the character ``▁``, which models take for a space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = pieces(model)
        for batch in batches:
            for b in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                ids, ends = b.column(1).flatten().to_numpy(), np.cumsum(b.column(1).value_lengths().to_numpy())
                text = [p.decode(x) for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(text)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)
