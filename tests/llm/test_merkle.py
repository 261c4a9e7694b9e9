import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazecast.llm import merkle
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, document, table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DOCS_PER_SOURCE = {
    "web": 28,
    "é": 9,
    "z": 4,
    "Z": 3,
    "": 2,
    None: 10,
    "😀": 1,
    "\uffff": 1,
}
DOCS = [
    document(
        100 - i,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        ("aa", None, "-")[i % 3],
        source,
    )
    for source, size in DOCS_PER_SOURCE.items()
    for i in range(size)
]
DOCS += [
    document(None, "no id"),
    document(100, "a second\ntext"),
    *[document(5, "again", source="copies")] * 20,
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each node's inclusion proof (its siblings at every level)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
    root, parent_proofs = reference_merkle_tree(
        [sha256(*group) for group in groups], fan_out
    )
    return root, [
        [(group[:i], group[i + 1 :]), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def reference_merkle_proofs(rows, fan_out=3):
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    )
    rows_by_source = [
        [row for row in sorted_rows if row[3] == source] for source in sources
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), fan_out)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("published") / "manifest")
    colliding_cols = {
        name: F.lit(name)
        for name in ("leaf", "tree", "index", "digest", "serial", "root")
    }
    merkle.build_manifest(
        table(spark, "documents", DOCS).withColumns(colliding_cols), FIELDS, dest
    )
    return merkle.Manifest.open(spark, dest)


def test_proofs_match_reference(manifest):
    actual = (
        manifest.prove().select("doc_id", "leaf", "subroot", "root", "proof").collect()
    )
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in actual]
    assert sorted(map(repr, actual)) == sorted(
        repr((row[0], *rest)) for row, *rest in reference_merkle_proofs(DOCS)
    )


def test_records_are_content_addressed_and_deduplicated(manifest):
    records = manifest.records.collect()
    assert all(
        row.digest.hex() == sha256(*(child.hex() for child in row.children))
        for row in records
    )
    assert len({row.digest.hex() for row in records}) == len(records)
    assert_same_rows(
        manifest.sources.select("source", "size"),
        (DOCS_PER_SOURCE | {"web": 30, "copies": 20}).items(),
    )


def test_only_unchanged_rows_verify(spark, manifest):
    # The second and third rows are corrupted on purpose, and the last was never published.
    original = [DOCS[0], DOCS[1], DOCS[30], document(999, "stray")]
    received = [
        original[0],
        document(99, None, None),
        (*original[2][:3], "web", original[2][4]),
        original[3],
    ]
    rows = [
        (*row, plain_leaf(original_row))
        for row, original_row in zip(received, original)
    ] * 2
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, published string"
    result = manifest.verify(spark.createDataFrame(rows, schema), "published")
    expected = [
        (100, manifest.root, True),
        (99, manifest.root, False),
        (98, manifest.root, False),
        (None, None, False),
    ]
    assert_same_rows(result.select("doc_id", "root", "verified"), expected)


@pytest.mark.parametrize(("tier", "level"), [("rows", 1), ("rows", 2), ("sources", 1)])
def test_rows_under_missing_record_are_reported_as_unverified(
    spark, manifest, tier, level
):
    def get_ancestors(node, proof):
        return {node := sha256(*before, node, *after) for before, after in proof}

    missing = min(
        row.digest.hex()
        for row in manifest.records.filter(
            f"tier = '{tier}' AND level = {level}"
        ).collect()
    )
    corrupted = replace(
        manifest,
        records=manifest.records.filter(F.col("digest") != bytes.fromhex(missing)),
    )
    result = corrupted.verify(
        table(spark, "documents", DOCS).withColumn("leaf", merkle.leaf_digest(FIELDS))
    )
    expected = [
        (leaf, *[missing not in get_ancestors(leaf, proof)] * 2)
        for _, leaf, _, _, proof in reference_merkle_proofs(DOCS)
    ]
    assert {verified for *_, verified in expected} == {False, True}
    assert_same_rows(result.select("leaf", F.isnotnull("proof"), "verified"), expected)


def test_truncated_records_fail_verification(spark, manifest):
    corrupted = replace(
        manifest,
        records=manifest.records.withColumn("children", F.slice("children", 1, 1)),
    )
    result = corrupted.verify(
        table(spark, "documents", DOCS).withColumn("leaf", merkle.leaf_digest(FIELDS))
    )
    assert_same_rows(result.groupBy("verified").count(), [(False, len(DOCS))])


def test_skewed_sources_and_records_do_not_affect_proofs(
    spark, every_key_is_large, monkeypatch
):
    monkeypatch.setattr(merkle, "_REGION_NODES", 2)
    rows = DOCS[-24:]
    proofs = merkle.build_manifest(
        table(spark, "documents", rows), FIELDS, fan_out=4
    ).prove()
    actual = proofs.select(
        "doc_id",
        "root",
        merkle.proof_digest("proof"),
        merkle.folded_root("leaf", "proof"),
    )
    expected = [
        (
            row[0],
            root,
            sha256(*(node for before, after in proof for node in before + after)),
            root,
        )
        for row, _, _, root, proof in reference_merkle_proofs(rows, 4)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows", [[], DOCS[:1]])
def test_root_is_none_for_empty_input_and_leaf_for_single_row(spark, rows):
    manifest = merkle.build_manifest(table(spark, "documents", rows), FIELDS)
    assert manifest.root == (plain_leaf(rows[0]) if rows else None)
    assert_same_rows(
        manifest.prove().select("subroot", "proof"), [(manifest.root, [])] * len(rows)
    )
