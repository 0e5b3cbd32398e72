"""Manifests against a tree built the plain way, level by level over the whole list."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabwright.llm import merkle_manifest as mm


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fan: int) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the siblings of its path."""
    nodes, below = leaves, [[i] for i in range(len(leaves))]
    siblings = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + fan, len(nodes))) for i in range(0, len(nodes), fan)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf] += [nodes[k] for k in run if k != i]
        nodes, below = [h("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 28, 82])
def test_appending_gives_the_plain_tree(n):
    leaves = [h(str(i)) for i in range(n)]
    tree = mm.OpenTree(mm.levels_of(n, 3), 3)
    for leaf in leaves:
        tree.append(leaf)
    root, witnesses = tree.close()
    expected, siblings = plain_tree(leaves, 3)
    assert root == expected
    assert ["".join(before + after for before, after in w) for w in witnesses] == ["".join(s) for s in siblings]


def frame(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_of_a_table(spark):
    # made-up rows: nulls everywhere, a repeated row, a repeated key, a hot group over many blocks
    rows = [(i, f"Text {i} é", "en") for i in range(40)] + [(5, "Text 5 é", "en"), (5, "other", "en"), (None, None, "en")]
    rows += [(1, "", None), (2, "-", "de"), (3, "B", "é"), (4, "B", "é"), (9, "x" * 100_000, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("node", F.lit("clash"))
    changed = mm.leaf_digest("doc_id", F.upper("text"))
    made = mm.build_manifest(docs, ["doc_id", "text"], extra=changed, fan=3, block_levels=1)
    found = made.select("*", mm.fold("leaf", "witness").alias("own"), mm.fold("extra", "witness").alias("folded"),
                        mm.witness_text("witness").alias("siblings")).collect()

    groups = {}
    for key, text, lang in rows:
        groups.setdefault(lang, []).append((key is not None, key or 0, h(frame(key) + frame(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])], 3) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order], 3)
    expected = sorted((str(g), leaf, trees[g][0], root, "".join(own + tops[order.index(g)]))
                      for g in order for (*_, leaf), own in zip(sorted(groups[g]), trees[g][1]))
    assert sorted((str(r["lang"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == expected
    assert all(r["own"] == root for r in found)
    same = {h(frame(k) + frame(t)) for k, t, _ in rows if (t or "").upper() == (t or "")}
    assert all((r["folded"] == root) == (r["leaf"] in same) for r in found)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    row = mm.build_manifest(one, ["text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] == h("1:a") and row["witness"] == []
    assert mm.build_manifest(one.limit(0), ["text"]).count() == 0
