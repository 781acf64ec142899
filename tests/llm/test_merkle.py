from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from joblens.llm import merkle
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import collect_sorted_tuples

# With a fanout of 3, these sizes cover single-leaf trees, full trees and trailing single-child nodes.
SOURCE_SIZES = {
    "": 1,
    "Z": 2,
    "a": 3,
    "b": 4,
    "big": 85,
    "c": 9,
    "d": 10,
    "é": 27,
    "￿": 1,
    "😀": 28,
}
ROWS = [
    (7 * n % size - 3, f"Text {n}", source)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]


def sha256_concat(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    values = (row[name] for name in merkle.LEAF_COLUMNS)
    return sha256_concat(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(leaves, fanout):
    """Return the Merkle root, each leaf's inclusion proof, and all node digests in postorder."""
    nodes = [(leaf, [i], [leaf]) for i, leaf in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        sibling_groups, nodes = [
            nodes[i : i + fanout] for i in range(0, len(nodes), fanout)
        ], []
        for siblings in sibling_groups:
            digests = [node[0] for node in siblings]
            for child_index, (_, leaf_indices, _) in enumerate(siblings):
                for i in leaf_indices:
                    proofs[i].append(
                        (
                            "".join(digests[:child_index]),
                            "".join(digests[child_index + 1 :]),
                        )
                    )
            parent = sha256_concat(*digests)
            leaf_indices, log = (
                [item for node in siblings for item in node[field]] for field in (1, 2)
            )
            nodes.append((parent, leaf_indices, [*log, parent]))
    return nodes[0][0], proofs, nodes[0][2]


def build_reference_manifest(rows, fanout):
    """Return the root, the subroot and proof of each distinct leaf, and each tree's postorder log."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(
            (row["doc_id"] is not None, row["doc_id"], reference_leaf_hash(row))
        )
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    leaves = [[leaf for *_, leaf in sorted(by_source[source])] for source in sources]
    trees = [build_reference_tree(source_leaves, fanout) for source_leaves in leaves]
    root, top_proofs, top_log = build_reference_tree(
        [tree[0] for tree in trees], fanout
    )
    proofs = {}
    for source_leaves, (subroot, source_proofs, _), top_proof in zip(
        leaves, trees, top_proofs
    ):
        for leaf, proof in zip(source_leaves, source_proofs):
            proofs.setdefault(leaf, (subroot, proof + top_proof))
    return (
        root,
        proofs,
        {merkle.TOP_TREE_ID: top_log} | {n: tree[2] for n, tree in enumerate(trees)},
    )


@pytest.fixture(scope="module")
def documents(corpus):
    return corpus(ROWS + EDGE_CASE_ROWS + [(9006, "the same id, another text", None)])


@pytest.fixture(scope="module")
def manifest(spark, documents, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifests") / "first")
    merkle.build_manifest(documents.repartition(5), manifest_dir, fanout=3)
    return merkle.read_manifest(spark, manifest_dir)


def test_logs_list_nodes_in_postorder_with_contiguous_positions(documents, manifest):
    root, _, logs = build_reference_manifest(documents.collect(), 3)
    assert manifest.root == root
    assert Counter(
        collect_sorted_tuples(manifest.log, "tree", "position", "digest")
    ) == Counter(
        (tree, *entry) for tree, log in logs.items() for entry in enumerate(log)
    )


def test_proofs_match_reference_tree(documents, manifest):
    rows = documents.collect()
    root, proofs, _ = build_reference_manifest(rows, 3)
    verified_rows = merkle.verify_documents(manifest, documents).collect()
    assert Counter(row.leaf for row in verified_rows) == Counter(
        map(reference_leaf_hash, rows)
    )
    for row in verified_rows:
        assert (row.subroot, list(map(tuple, row.proof))) == proofs[row.leaf]
        assert row.verified and row.folded_root == row.root == root


def test_subset_verification_distinguishes_valid_tampered_and_unknown_rows(
    corpus, manifest
):
    doc_id, text, source = ROWS[30]
    input_rows = [ROWS[0], ROWS[-1], (doc_id, text.lower(), source), (9001, "", "odd")]
    result_df = merkle.verify_documents(
        manifest, corpus([*input_rows, (1, "new", "elsewhere")])
    )
    status_df = result_df.select("source", "verified", F.col("folded_root").isNotNull())
    assert set(collect_sorted_tuples(status_df)) == {
        ("", True, True),
        ("😀", True, True),
        (source, False, True),
        ("odd", False, True),
        ("elsewhere", False, False),
    }


def test_single_document_root_equals_leaf_hash(corpus):
    single_doc_df = corpus([(1, "text", "a")])
    (row,) = merkle.verification_report(single_doc_df, single_doc_df).collect()
    assert (
        row.leaf
        == row.subroot
        == row.root
        == row.folded_root
        == reference_leaf_hash(single_doc_df.first())
    )
    assert row.verified and row.proof_sha256 == sha256_concat()


def test_empty_manifest_has_no_root_and_fails_verification(corpus):
    manifest = merkle.build_manifest(corpus([]))
    assert manifest.root is None
    result_df = merkle.verify_documents(manifest, corpus(EDGE_CASE_ROWS[-1:]))
    assert collect_sorted_tuples(result_df, "verified") == [(False,)]
