import hashlib
import zlib

from shelfwise.llm.manifest import tampered_documents
from tests.llm.documents import SCHEMA, odd_texts


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return h(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def tree(nodes):
    """(root, proof of each leaf as a list of (left, right) siblings) by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([h(*run) for run in runs])
    proofs = []
    for run, upper in zip(runs, above):
        proofs += [[(run[:i], run[i + 1 :]), *upper] for i in range(len(run))]
    return root, proofs


def by_hand(rows):
    """rows: (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in sources[name]]) for name in names]
    root, tops = tree([t[0] for t in trees])
    out = []
    for name, (subroot, proofs), top in zip(names, trees, tops):
        for row, proof in zip(sources[name], proofs):
            steps = proof + top
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*row[:4], text))
            for left, right in steps:
                folded = h(*left, folded, *right)
            siblings = [d for left, right in steps for d in left + right]
            out.append((row[0], leaf(row), subroot, root, h(*siblings), folded, folded == root))
    return sorted(out)


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, source, n, "extra") for i, source, lang, n, t in rows], SCHEMA)
    found = tampered_documents(docs)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows)


def test_proofs_equal_plain_recursion(spark):
    texts = odd_texts()
    rows = [(i, "hot", None if i % 7 == 0 else "en", i, f"Text {i}") for i in range(300)]
    rows += [(1000 + i, None if i % 3 == 0 else f"é{i % 19}", "de", None, t) for i, t in enumerate(texts)]
    rows += [(2000 + i, f"single-{i}", "fr", 5, "SAME") for i in range(17)]
    rows += [rows[0], (5, "hot", "en", 5, "another row of this id")]
    check(spark, rows)
    assert not all(r[6] for r in by_hand(rows))


def test_single_row_single_source_and_empty_table(spark):
    check(spark, [(5, "a", "en", 1, "One")])
    check(spark, [(i, None, None, None, None) for i in range(17)])
    assert tampered_documents(spark.createDataFrame([], SCHEMA)).count() == 0
