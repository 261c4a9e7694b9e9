import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hazecast.llm import golay, queries, simhash
from hazecast.llm.tables import read_table
from tests.compare import assert_same_rows, configured, get_shuffled_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    generate_text,
    reference_connected_components,
    fetch_sql_rows,
    table,
)
from tests.made_up import frame


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, distance=4):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def brute_force_clusters(texts):
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints)
    )
    return [
        (i, f"{value:016x}", component_ids[i]) for i, value in enumerate(fingerprints)
    ]


def test_words_within_two_bits_share_a_golay_key():
    error_table = golay.build_error_table()
    assert sorted(set((error_table >= 0).sum(axis=1))) == [1, 6]
    flip_masks = np.array([1 << a | 1 << b for a in range(23) for b in range(a + 1)])
    for word in np.random.default_rng(0).integers(0, 1 << 23, 200):
        word_keys = golay.compute_fuzzy_keys(np.array([word]), error_table)[1]
        neighbor_indices, neighbor_keys = golay.compute_fuzzy_keys(
            word ^ flip_masks, error_table
        )
        assert len(set(neighbor_indices[np.isin(neighbor_keys, word_keys)])) == len(
            flip_masks
        )


@pytest.mark.parametrize(
    ("distance", "block_rows", "cluster"),
    [(4, 100_000, 500), (5, 100_000, 500), (4, 6, 60)],
)
def test_similarity_edges_give_same_components_as_brute_force(
    spark, distance, block_rows, cluster
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [rng.getrandbits(64) for _ in range(500)]
    dense_cluster = [
        flip_random_bits(seeds[0], rng.randint(2, 6)) for _ in range(cluster)
    ]
    fingerprints = sorted(
        {
            *seeds,
            *(flip_random_bits(seed, 1 + i % 6) for i, seed in enumerate(seeds)),
            *dense_cluster,
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.build_similarity_edges(
        frame(spark, "node bigint", [(value,) for value in signed * 2]),
        distance,
        block_rows,
    )
    actual_pairs = [
        (signed.index(src), signed.index(dst))
        for src, dst in edges_df.distinct().collect()
    ]
    assert reference_connected_components(
        len(fingerprints), actual_pairs
    ) == reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, distance)
    )


def test_edge_case_and_long_texts_match_reference(spark):
    long_text = generate_text(0, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b c d e",
        "same " * 50,
        long_text,
        long_text + " tail",
        generate_text(1),
        generate_text(1),
    ]
    docs_df = table(spark, "documents", map(document, range(len(texts)), texts))
    assert_same_rows(simhash.find_near_duplicates(docs_df), brute_force_clusters(texts))


def test_simhash_groups_query_matches_brute_force(spark, medium_folder):
    texts = [
        text
        for (text,) in fetch_sql_rows(
            medium_folder, "select text from documents order by doc_id"
        )
    ]
    assert_same_rows(
        queries.simhash_groups(spark, medium_folder), brute_force_clusters(texts)
    )


def test_dedup_keeps_one_row_per_cluster_regardless_of_ids_and_column_names(spark):
    expected_rows = [
        document(1, generate_text(1)),
        document(1, generate_text(2)),
        document(None, generate_text(3)),
        document(4, None),
    ]
    duplicate_rows = [
        *expected_rows,
        document(2, generate_text(1).upper()),
        document(None, generate_text(2)),
        document(5, ""),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("_identity", "_copy", "node", "least", "a.b")
    }
    deduped_df = simhash.drop_near_duplicates(
        table(spark, "documents", duplicate_rows + expected_rows).withColumns(
            extra_columns
        )
    )
    assert_same_rows(deduped_df, [(*row, *extra_columns) for row in expected_rows])


def test_dedup_shuffles_documents_once(spark, sample_folder):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            read_table(spark, sample_folder, "documents")
        )
        assert (
            sum("source" in columns for columns in get_shuffled_columns(deduped_df))
            == 1
        )


def test_rejects_max_distance_beyond_key_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_similarity_edges(frame(spark, "node bigint", []), max_distance=6)
