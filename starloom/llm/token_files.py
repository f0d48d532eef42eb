"""Token ids in bit-packed files, in document order.

A file is a row of blocks, each followed by a newline byte::

    header   8 unsigned 64-bit numbers: magic, file's place, block's place,
             bits per id, documents, ids, 0, 0
    doc_id   signed 64-bit number per document
    offset   unsigned 64-bit number per document and one more: ids before it in the block
    ids      packed with the fewest bits that hold the vocabulary, highest bit first

All numbers are little-endian. As ids have one width, any range of a block can
be unpacked alone, without what comes before it. Files and blocks carry their
place in the order; the ids before each follow from the counts in the headers.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.binary_files import read_files, write_records
from starloom.llm.text_batches import text_slices
from starloom.llm.word_table import WordTable, gather
from starloom.session import materialize

MAGIC = int.from_bytes(b"TOKENIDS", "little")
HEADER = 8
#: Ids after which a block ends; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Words that a worker remembers at most.
KNOWN = 900_000
#: Control characters at which Python splits texts, though tokenizers keep them, and all other white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACES = re.compile(r"[^\S\x1c-\x1f]+")


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(data: bytes | memoryview, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed stream, touching only their bytes."""
    first, last = start * bits // 8, (stop * bits + 7) // 8
    flat = np.unpackbits(np.frombuffer(data, np.uint8, last - first, first))[start * bits - first * 8:]
    wide = np.zeros((stop - start, 32), np.uint8)
    wide[:, 32 - bits:] = flat[:(stop - start) * bits].reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word only once.

    That holds for tokenizers that split at white space and drop it. Others, as
    a probe finds out, encode every text as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = all(whole(t) == sum(map(whole, t.split()), []) for t in (" One  two,\nthree's 4a b ", "a b", "É 's x"))
        self.marks_apart = whole("abc.,!") == whole("abc") + whole(".,!") and whole("É'$") == whole("É") + whole("'$")
        self.caseless = whole("AbC") == whole("abc")
        vocabulary = self.tokenizer.get_vocab()
        self.bits = bits_for(max(vocabulary.values()) + 1)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self.words, self.parts = WordTable(self._spell_words, KNOWN), WordTable(self._spell_parts, KNOWN)

    def _spell_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words are put together from their letters and the punctuation after them."""
        parts = []
        for word in words:
            core = word.rstrip(punctuation) if self.marks_apart else ""
            lower = core.lower()
            if lower.isalpha():  # not so where a capital's lower case ends in a mark
                parts += lower if self.caseless and core.isascii() else core, word[len(core):]
            else:
                parts += word, ""
        ids, lengths = self.parts.encode(parts)
        return ids, lengths.reshape(-1, 2).sum(1)

    def _spell_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Runs of letters are encoded together and told apart by the word-end mark."""
        plain = np.fromiter(map(str.isalpha, parts), bool, len(parts)) & self.ends.any()
        letters = " ".join(compress(parts, plain))
        ids = np.array(self.tokenizer.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.int64)
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != plain.sum():  # a letter that is lower-cased to more than letters
            plain[:], ids, stops = False, ids[:0], stops[:0]
        each = [e.ids for e in self.tokenizer.encode_batch_fast(list(compress(parts, ~plain)), add_special_tokens=False)]
        lengths = np.zeros(len(parts), np.int64)
        lengths[plain], lengths[~plain] = np.diff(stops, prepend=0), [len(e) for e in each]
        flat = np.concatenate([ids, np.fromiter(chain.from_iterable(each), np.int64)])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts = np.zeros(len(parts), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return gather(flat, starts, lengths), lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in turn, and how many each has."""
        if not self.by_word:
            each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(each), np.uint32), np.array([len(e) for e in each], np.int64)
        split = [SPACES.split(t) if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        ids, lengths = self.words.encode(list(chain.from_iterable(split)))
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(upto)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def block(part: int, place: int, bits: int, docs: list[int], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
    header = np.array([MAGIC, part, place, bits, len(docs), offsets[-1], 0, 0], "<u8")
    return b"".join([header.tobytes(), np.array(docs, "<i8").tobytes(), offsets.tobytes(), pack(ids, bits)])


def blocks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, memoryview]]:
    """Header, doc_ids, offsets and packed ids of every block of a file."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, "<u8", HEADER, at)
        if header[0] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        bits, docs, ids = (int(x) for x in header[3:6])
        at += 8 * HEADER
        doc_ids, offsets = np.frombuffer(content, "<i8", docs, at), np.frombuffer(content, "<u8", docs + 1, at + 8 * docs)
        at += 8 * (2 * docs + 1)
        size = (ids * bits + 7) // 8
        yield header, doc_ids, offsets, content[at:at + size]
        at += size + 1


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> str:
    """Encodes every text (null: empty) and writes the ids, ``end_id`` after each document.

    Documents are in ascending doc_id order, those without one first, and rows
    with one doc_id in the order of their texts. Returns the folder. The texts
    are shuffled once, to put them in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, 1):
            docs = batch.column(0).to_pylist()
            ids, lengths = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            ids, upto = np.insert(ids, np.cumsum(lengths), end_id), np.cumsum(lengths + 1)
            first = done = 0
            while first < len(docs):
                last = min(int(np.searchsorted(upto, done + BLOCK_IDS)) + 1, len(docs))
                data = block(part, place, encoder.bits, docs[first:last], lengths[first:last] + 1, ids[done:upto[last - 1]])
                yield pa.record_batch({"value": [data]})
                first, done, place = last, int(upto[last - 1]), place + 1

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id")
    ordered = docs.select(key, "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return write_records(ordered.mapInArrow(run, "value binary"), "token_files", "\n")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read from the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                before = 0
                for header, doc_ids, offsets, packed in blocks(memoryview(content.as_buffer())):
                    ids = unpack(packed, int(header[3]), 0, int(header[5])).astype("<u4")
                    cut = offsets.astype(np.int64)
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(cut, cut[1:])]
                    yield pa.record_batch({"part": np.full(len(doc_ids), int(header[1])), "doc_id": doc_ids,
                                           "before": before + cut[:-1], "n_tokens": np.diff(cut), "ids_crc32": np.array(crc, np.int64)})
                    before += int(cut[-1])

    found = materialize(read_files(spark, path).mapInArrow(
        run, "part long, doc_id long, before long, n_tokens long, ids_crc32 long"), "token_index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (found.join(F.broadcast(files), "part")
            .select(F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")).alias("doc_id"),
                    (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def packed_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents to packed files and reads back where each document lies."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer, 1)
    return token_file_index(spark, path)
