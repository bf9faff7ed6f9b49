"""Manifests, whitening and packing against brute force. All rows here are made up for the tests."""

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadflow.llm import merkle_manifest, packing, whitening


def staging(spark, folder):
    count = iter(range(1000))

    def stage(df, name):
        path = f"{folder}/{name}-{next(count)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return stage


# ------------------------------------------------------------------- manifest
def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_leaf_digests_tell_nulls_texts_and_borders_apart(spark):
    rows = [(None, "a"), ("", "a"), ("-", "a"), ("ä", "b"), ("a", "1:a"), ("a1:a", "")]
    found = spark.createDataFrame(rows, "x string, y string").select(merkle_manifest.leaf_digest(F.col("x"), F.col("y")).alias("d"))
    want = [sha("-1:a"), sha("0:1:a"), sha("1:-1:a"), sha("2:ä1:b"), sha("1:a3:1:a"), sha("4:a1:a0:")]
    assert [r.d for r in found.collect()] == want and len(set(want)) == len(want)


def plain_tree(leaves):
    """The root, and each leaf's siblings, one level at a time."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        parents = []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append("".join(d for j, (d, _) in enumerate(run) if j != place))
            parents.append((sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], proofs


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_a_tree_built_level_by_level(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)  # small blocks: several sweeps
    sizes = {"hot": 100, None: 1, "b": 2, "": 3, "é": 10, **{f"s{i}": 1 + i % 4 for i in range(9)}}
    keys = [(source, i) for source, n in sizes.items() for i in range(n)] + [("hot", 5), ("hot", 5), ("b", None)]
    rows = [(source, key, sha(f"{source} {key} {n // len(keys)}"), "kept", "clash") for n, (source, key) in enumerate(keys)]
    table = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string, number string, manifest string").repartition(5)
    found = merkle_manifest.build_manifest(table, staging(spark, scratch))
    assert found.columns == ["source", "doc_id", "leaf", "number", "manifest"]

    groups = collections.defaultdict(list)
    for source, key, leaf, *_ in rows:
        groups[source].append(((key is not None, key or 0, leaf), key, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf in sorted(groups[s])]) for s in names]
    root, ends = plain_tree([subroot for subroot, _ in trees])
    want = collections.Counter()
    for source, (subroot, proofs), end in zip(names, trees, ends):
        for (_, key, leaf), proof in zip(sorted(groups[source]), proofs):
            want[source, key, leaf, subroot, root, sha("".join(proof + end)), root] += 1
    proof = F.col("manifest.proof")
    checked = found.select(
        "source", "doc_id", "leaf", "manifest.subroot", "manifest.root", merkle_manifest.proof_digest(proof),
        merkle_manifest.fold_proof(F.col("leaf"), proof),
    )
    assert collections.Counter(map(tuple, checked.collect())) == want
    changed = found.select(merkle_manifest.fold_proof(F.sha2("leaf", 256), proof) == F.col("manifest.root")).distinct()
    assert [r[0] for r in changed.collect()] == [False]


def test_manifest_of_one_row_and_of_none(spark, scratch):
    table = spark.createDataFrame([("a", 1, sha("x"))], "source string, doc_id bigint, leaf string")
    (row,) = merkle_manifest.build_manifest(table, staging(spark, scratch)).collect()
    assert row.manifest.root == row.manifest.subroot == row.leaf
    assert merkle_manifest.build_manifest(table.limit(0), staging(spark, f"{scratch}/none")).count() == 0


# ------------------------------------------------------------------ whitening
MATRICES = {
    "repeated values": [5.0, 5, 5, 5, 3, 3, 1, 1, 1, 0, 0],
    "spread values": [1e6, 1e3, 1, 1e-3, 1e-6],
    "one value": [4.0],
    "close values": [1 + 1e-12, 1, 1 - 1e-12, 0.5],
}


@pytest.mark.parametrize("name", MATRICES)
def test_components_solve_the_eigenvalue_problem(name):
    values = np.array(MATRICES[name])
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    diagonal, side, q = whitening.tridiagonal((matrix + matrix.T) / 2)
    found = whitening.leading_eigenvalues(diagonal, side, len(values))
    components = whitening.eigenvectors(diagonal, side, found) @ q.T
    size = values.max()
    assert np.allclose(found, values, atol=1e-13 * size)
    assert np.allclose(components @ components.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(components @ matrix, found[:, None] * components, atol=1e-12 * size)


def test_whitened_vectors_are_uncorrelated_and_odd_ones_left_out(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e6
    vectors[:, 5] = vectors[:, 0]  # varies in five directions only
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] * 2  # every vector twice
    odd = [(None, None, None), (1, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (2, [float("nan")] * 6, ""), (3, [float("inf")] * 6, ""), (4, [], "")]
    table = spark.createDataFrame(rows + odd, "id bigint, embedding array<double>, whitened string").repartition(7)
    usable = whitening.usable_vectors(table)
    assert usable.count() == 600
    model = whitening.fit_whitening(usable, 32)
    found = whitening.whiten(usable, model)
    assert found.columns == table.columns and len(model.eigenvalues) == 5
    whitened = np.array([r.whitened for r in found.orderBy("id").collect()])[::2]
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-7)
    assert np.allclose(model.eigenvalues, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:0:-1], rtol=1e-6)
    assert whitening.identity_error(found) < 1e-6


def test_whitening_of_equal_vectors_and_of_none(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0])] * 4, "id int, embedding array<double>")
    model = whitening.fit_whitening(table)
    assert model.moments.sums() == [8, 12]
    assert [r.whitened for r in whitening.whiten(table, model).collect()] == [[]] * 4
    assert whitening.fit_whitening(table.limit(0)) is None


# -------------------------------------------------------------------- packing
TEXTS = [
    None, "", "  \n ", "One, two; three's 123", "ÄÖ ß x 😀 " * 40, "à ̀b c\u0085d\x1ce f\rg", "x" * 20_000,
    "İstanbul ΣΑΣ Å ﬁ 한국어 日本語", "end<|endoftext|>start <|startoftext|>", "word " * 9_000, "one" * 30 + " it's",
]


def packed(spark, texts, capacity):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, offset string")
    encoded = packing.encode_documents(documents, packing.tokenizer_file(spark)).drop("text")
    return packing.pack_pieces(packing.cut_pieces(encoded, capacity), ["doc_id", "start"], capacity).collect()


@pytest.mark.parametrize("capacity", [64, 4096])
def test_sequences_hold_every_token_of_every_text_once(spark, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = TEXTS * 3
    documents, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for r in packed(spark, texts, capacity):
        ids = np.frombuffer(r.token_ids, "<u4")[r.start : r.start + r.length].tolist()
        assert len(ids) == r.length <= capacity
        documents[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        own = [x for _, ids in sorted(documents[i].items()) for x in ids]
        assert own == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces.items())]).tolist()
        assert sorted(pieces) == [0, *ends[:-1]] and ends[-1] <= capacity


def test_lengths_fill_the_shortest_packs_first():
    # The 6 and the 5 open packs; the 3 goes to the shorter one, which makes the other one shorter, so the 2 goes there.
    places = packing.place_lengths({6: 1, 5: 1, 3: 1, 2: 1}, 10)
    assert places.tolist() == [[0, 0, 6], [1, 1, 5], [2, 1, 0], [3, 0, 0]]


def test_packs_of_many_lengths_have_little_padding():
    rng = np.random.default_rng(7)
    lengths = np.minimum(rng.lognormal(6, 1.2, 100_000).astype(int) + 1, 4096)
    histogram = dict(zip(*[x.tolist() for x in np.unique(lengths, return_counts=True)]))
    places = packing.place_lengths(histogram)
    ends = np.append(places[1:, 0], len(lengths))
    sequences = max(places[:, 1] + ends - places[:, 0])
    assert sequences * 4096 < lengths.sum() * 1.005


def test_packing_no_documents(spark):
    assert packed(spark, [], 64) == []
