"""The distributed manifest against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import merkle_manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top digest, and per leaf the digests left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 16 * 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
        nodes, at = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def plain_proofs(rows):
    sources = {}
    for doc, source, text in rows:
        field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        sources.setdefault(source, []).append((doc is not None, doc or 0, sha(field(doc), field(text)), doc))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree([r[2] for r in sorted(sources[s], key=lambda r: r[:3])]) for s in names]
    root, above = tree([t[0] for t in tops])
    return sorted(((r[3], r[2], subroot, root, path + over) for s, (subroot, paths), over in zip(names, tops, above)
                   for r, path in zip(sorted(sources[s], key=lambda r: r[:3]), paths)), key=str)


def case(name: str):
    spread = [(i * 7_919_000_003 - 10**12, "wide", f"t{i}") for i in range(300)]
    repeated = [(5, "a", "x"), (5, "a", "y"), (5, "a", "x"), (6, "a", "z"), (None, "a", "n"), (None, "a", None), (None, None, "")]
    return {"sources": [(i, f"s{i % 40}" if i % 3 else "é", "text") for i in range(900)] + spread + repeated,
            "one row": [(1, None, "A")], "one source": [(i, "s", None) for i in range(257)], "empty": []}[name]


@pytest.mark.parametrize("name", ["sources", "one row", "one source", "empty"])
def test_proofs_equal_a_plain_tree(spark, name):
    """Ids far apart, negative, missing or repeated; sources with one row; more than 16 sources."""
    rows = case(name)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("clash"))
    proofs = merkle_manifest.build(docs, merkle_manifest.leaf_digest(F.col("doc_id"), F.col("text")), keep=["place"]).proofs()
    assert proofs.columns == ["doc_id", "place", "leaf", "subroot", "root", "path"]
    checked = proofs.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("path")))
    checked = checked.withColumn("changed", merkle_manifest.fold(F.sha2("leaf", 256), F.col("path"))).collect()
    assert all(r.folded == r.root and r.changed != r.root for r in checked)
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in checked), key=str)
    assert got == (plain_proofs(rows) if rows else [])
