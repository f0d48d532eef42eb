"""Text operators against plain re-computations on small made-up rows: nulls,
empty texts, repeated rows, and columns named like the operators' own."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from starloom.llm import language_model, mixture, order_minhash, sentence_pieces, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = ["One two three four five", "one TWO three four five", "", None, " \t\n", "word", "straße café a.b, 42!", "x " * 4000,
         "漢字 かな text", "One two three four five"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 5 else "en", None if i % 4 == 0 else f"s{i % 2}", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "s1", 0)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups_equal_brute_force(docs, empty):
    rows = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3)
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((i, f"{f:016x}", ids[g]) for (i, f), g in zip(rows, group)), key=str)
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect()), key=str) == want
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_every_near_duplicate_group_keeps_one_row(spark):
    """Also groups whose rows have no doc_id, or share one with another text."""
    rows = [(1, "one two three four"), (1, "red green blue grey"), (2, "red green blue grey"), (None, "one two three four"),
            (None, "sun moon star sky"), (None, "sun moon star sky")]
    made = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], SCHEMA)
    kept = sorted((r["text"], r["doc_id"]) for r in corpus_pipeline.drop_near_duplicates(spark, made, "").collect())
    assert kept == [("one two three four", 1), ("red green blue grey", 1), ("sun moon star sky", None)]


def test_trie_join_loses_no_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    codes = [base]
    for _ in range(4):
        codes.append(codes[-1] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)))
    codes = np.unique(np.concatenate(codes))
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3)
    want = simhash.local_roots(len(codes), a, b, np.arange(len(codes)))
    for per in (20_000, 20):  # one subtree, and many
        old, simhash.PER_SUBTREE = simhash.PER_SUBTREE, per
        try:
            links = simhash.near_codes(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long"), len(codes)).collect()
        finally:
            simhash.PER_SUBTREE = old
        at = {int(c): i for i, c in enumerate(codes.view(np.int64))}
        found = simhash.local_roots(len(codes), *(np.array([at[r[k]] for r in links]) for k in "uv"), np.arange(len(codes)))
        assert (found == want).all()


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library, start, want = Tokenizer.from_file(path), 0, []
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=lambda r: (r[0] is not None, *r))
    for doc_id, text in rows:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    index = token_files.token_file_index(spark, token_files.write_token_files(docs, path, 1))
    assert sorted(map(tuple, index.collect()), key=lambda r: r[1]) == want
    assert token_files.token_file_index(spark, token_files.write_token_files(empty, path, 1)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_words_are_encoded_as_in_whole_texts(name):
    # Made-up texts with rare white space, marks and letters whose case changes their length.
    texts = ["", " ", "İstanbul, İ!", "ΑΣ ΣΑΣ. Σ", "ǅ ﬁ ß ẞ.", "don't DON'T' 're", "a1b2 --x-- x'", "áb̀. Å", "日本語 です。",
             "x\x1cy\x85z\u3000q\x1f", "abc\0d e\u200bf", "Same same SAME same!! same??"]
    encoder = token_files.WordEncoder(tokenizer(name))
    for _ in range(2):  # unknown words, then known ones
        ids, lengths = encoder.encode(texts)
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [list(part) for part in np.split(ids, np.cumsum(lengths)[:-1])] == want


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == (1000 * bits + 7) // 8
    for a, b in ((0, 1000), (3, 4), (501, 777), (10, 10)):
        assert (token_files.unpack(data, bits, a, b) == ids[a:b]).all()


def test_pieces_equal_the_library(monkeypatch, spark, docs, empty):
    """Also for texts cut into many chunks and blocks, within words and between unknown characters."""
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    odd = ["internationalization of  unremarkable   words\n\n" * 9, "abcdefgh" * 60 + " end ", " ▁ 漢字😀😀かな" * 12, " " * 99, "a" * 200 + "\t"]
    more = spark.createDataFrame([(100 + i, t, None, None, 0) for i, t in enumerate(odd)], SCHEMA)
    rows = docs.unionByName(more)
    want = sorted(((r["doc_id"], library.encode(r["text"] or ""), (r["text"] or "").replace("▁", " ")) for r in rows.collect()), key=str)
    for chunk, block in ((32_768, 256), (50, 3), (7, 4)):
        monkeypatch.setattr(sentence_pieces, "CHUNK", chunk)
        monkeypatch.setattr(sentence_pieces, "BLOCK", block)
        some = rows if chunk > 7 else more
        got = sentence_pieces.decode_documents(sentence_pieces.encode_documents(some, model), model).collect()
        assert sorted(((r["doc_id"], r["ids"], r["text"]) for r in got), key=str) == [w for w in want if chunk > 7 or (w[0] or 0) >= 100]
    assert sentence_pieces.encode_documents(empty, model).count() == 0


def test_matrices_multiply_in_any_order():
    rng = np.random.default_rng(1)
    a, b, c = (np.where(rng.random(s) < 0.4, 0.0, -np.inf) for s in ((3, 5), (5, 4), (4, 6)))
    times = sentence_pieces.product
    assert (times(times(a, b), c) == times(a, times(b, c))).all()


def test_fingerprints_follow_order_and_edits(spark, docs, empty):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[200:] + words[:200])), (4, " ".join(words[:300])), (5, "other text")]
    got = {r["doc_id"]: r for r in order_minhash.edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[1]["near_next"] == 1
    assert 0.9 < got[2]["near_next"] < 1 and got[4]["near_next"] == 0
    rows = order_minhash.edit_likeness(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert order_minhash.edit_likeness(empty).count() == 0


def test_repeated_words_are_numbered(spark):
    df = spark.createDataFrame([("a " * 50,), ("a " * 40,), ("a " * 50,)], "text string")
    a, b, c = (set(r["out"]) for r in order_minhash.with_fingerprint(df, "text", "out").collect())
    assert a == c and a != b and len(a) > 40


def test_mixture_meets_targets(spark, docs, empty):
    assert mixture.capped_targets({"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 450, 2) == {"a": 200, "b": pytest.approx(500 / 3), "c": pytest.approx(250 / 3)}
    # a and b overlap in 100 words; without them, b would have to repeat its own.
    assert mixture.route({("a",): 100, ("a", "b"): 100, ("b",): 50}, {"a": 100, "b": 150}, 2) == {("a",): 100, ("a", "b"): 100, ("b",): 50}
    rows = [(i, "w " * (1 + i * i % 90), "en", "abc"[i % 3], 0) for i in range(600)]
    made = spark.createDataFrame(rows, SCHEMA)
    size, taken = {}, {}
    for r in mixture.mix_documents(made).collect():
        n = len(r["text"].split())
        size[r["source"]], taken[r["source"]] = size.get(r["source"], 0) + n, taken.get(r["source"], 0) + n * r["copies"]
        assert 0 <= r["copies"] <= 2
    targets = mixture.capped_targets(size, {"a": 5, "b": 2, "c": 1}, 1.5 * sum(size.values()), 2)
    assert all(abs(taken[s] - targets[s]) <= 5 for s in size)
    assert mixture.mix_documents(docs).count() == docs.count() and mixture.mix_documents(empty).count() == 0


def test_long_documents_do_not_keep_a_mixture_from_its_target(spark):
    """Documents longer than what is missing are passed over; short ones make it up, however many it takes."""
    made = spark.createDataFrame([(i, "w " * (10_000 if i < 20 else 1 + i % 90), "en", "a", 0) for i in range(3000)], SCHEMA)
    size = sum(len(r["text"].split()) for r in made.collect())
    for seed in range(4):
        taken = sum(len(r["text"].split()) * r["copies"] for r in mixture.mix_documents(made, share=1.02, seed=seed).collect())
        assert abs(taken - 1.02 * size) <= 5


def test_character_model_is_a_distribution(spark):
    """Over all characters a context's probabilities sum to one, and a plain table gives the same top-order counts."""
    docs = spark.createDataFrame([("abracadabra abracad", True), ("abba", True), ("zzz", False), (None, True)], "text string, trusted boolean")
    counts = language_model.count_grams(docs)
    seen = {r["gram"]: r["n"] for r in counts.collect()}
    code = lambda s: sum(ord(c) << 16 * k for k, c in enumerate(reversed(s)))
    assert seen[code("abra")] == 3 and seen[code("\0\0\0a")] == 2 and seen[code("\0\0zz")] == 0
    every = spark.createDataFrame([(code("bra" + c), 0) for c in "abcdr z"], "gram long, n long")
    logp = {r["gram"]: r["logp"] for r in language_model.gram_probabilities(
        counts.unionByName(every).groupBy("gram").sum("n").withColumnRenamed("sum(n)", "n")).collect()}
    known = [np.exp(logp[code("bra" + c)]) for c in "abcdr "]
    assert sum(known) + np.exp(logp[code("braz")]) == pytest.approx(1.0)


def test_shouting_counts_wherever_it_stands():
    assert toxicity.patterns("calm words " * 200 + "LOUD " * 2000) == [False, True]
    assert toxicity.patterns("LOUD " * 400 + "calm words " * 2000) == [False, False]


def test_quality_and_toxicity_learn_from_labels(spark, docs, empty):
    """Made-up corpus: odd documents are symbol noise or hold an insult."""
    rng = np.random.default_rng(1)
    words = ["river", "stone", "garden", "window", "letter", "market", "silver", "winter"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, 30))
        rows.append((i, "".join(c + "#%" for c in text) if i % 10 == 1 else text + " blockhead" if i % 10 == 3 else text, "en", "s", 0))
    made = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 10 != 1), int(i % 10 == 3)) for i in range(0, 400) if i % 3] + [(None, None, None)],
                                   "doc_id long, quality int, toxic int")
    scored = language_model.add_perplexity(made, language_model.train(made, labels))
    judged = language_model.judge(scored, language_model.limits(scored, labels)).collect()
    assert not any(r["kept"] for r in judged if r["doc_id"] % 10 == 1) and sum(not r["kept"] for r in judged) < 45
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 10 == 3) for r in toxicity.toxicity_scores(made, labels).collect())
    for some in (docs.withColumnRenamed("n_chars", "perplexity"), empty):
        none = labels.where("false")
        assert language_model.add_perplexity(some, language_model.train(some, none)).count() == some.count()
        assert toxicity.toxicity_scores(some, none).count() == some.count()
