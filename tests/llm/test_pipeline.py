from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazecast.llm import queries
from hazecast.llm.tables import read_table
from hazecast.llm.tokens import broadcast_tokenizer
from hazecast.session import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import document, generate_text, write_tables

CLEAN_DOCS = [
    document(i, generate_text(i, 150, lang), lang)
    for i, lang in enumerate(["aa", "bb"] * 15)
]
CLEAN_DOCS += [
    document(30, generate_text(30, 20_000)),
    document(None, generate_text(31), None, None),
]
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    document(i, generate_text(i).upper().replace(" ", "!! ")) for i in range(40, 50)
]
NO_LANGUAGE_DOCS = [
    document(50, None),
    document(51, ""),
    document(52, "12 345."),
    document(53, "αβγ δεζ ηθ.", None),
]
DUPLICATE_DOCS = [
    document(60, CLEAN_DOCS[0][1]),
    document(61, CLEAN_DOCS[30][1] + " Ka."),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [document(70, f"{generate_text(70)} {generate_text(99, 12)}")]
TABLES = {
    "documents": CLEAN_DOCS
    + LOW_QUALITY_DOCS
    + NO_LANGUAGE_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS,
    "labels": [
        (row[0], int(row not in LOW_QUALITY_DOCS), 0)
        for row in CLEAN_DOCS[10:] + LOW_QUALITY_DOCS[:5] + NO_LANGUAGE_DOCS
    ],
    "benchmark": [(1, generate_text(99, 12))],
}


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    folder = write_tables(tmp_path, TABLES)
    extra_cols = {
        name: F.lit(name)
        for name in ("score", "strength", "lang_pred", "node", "contaminated", "length")
    }
    docs, to_remove = read_table(spark, folder, "documents").withColumns(extra_cols), [
        LOW_QUALITY_DOCS,
        NO_LANGUAGE_DOCS,
        DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
    ]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, to_remove = materialize(stage(spark, docs, folder)), to_remove[1:]
        assert_same_rows(
            docs,
            [(*row, *extra_cols) for rows in (CLEAN_DOCS, *to_remove) for row in rows],
        )
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert_same_rows(
        pieces.filter("piece = 0").select("doc_id"), [row[:1] for row in CLEAN_DOCS]
    )


def test_stored_sequences_decode_to_retained_texts(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path, TABLES), f"{tmp_path}/sequences"
    )
    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    tokens = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, f"<u{sequence.id_bytes}")
        assert (
            len(ids) == sum(p.length for p in sequence.pieces) <= 2_048
            and piece.offset in sequence.offsets
        )
        tokens[piece.doc_id] += ids[piece.offset : piece.offset + piece.length].tolist()
    decode = broadcast_tokenizer(spark)().decode
    texts = [(doc_id, decode(ids[:-1]), ids[-1]) for doc_id, ids in tokens.items()]
    assert_same_rows(texts, [(*row[:2], 0) for row in CLEAN_DOCS])


NULL = document(80, None, None, None)
EMPTY = document(81, "")
LONG = document(None, generate_text(82, 60_000))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_quality, [NULL, EMPTY, LONG, CLEAN_DOCS[10]] * 2),
        (corpus_pipeline.keep_known_languages, [LONG, CLEAN_DOCS[10]] * 2),
        (corpus_pipeline.keep_one_of_each_group, [NULL, LONG, CLEAN_DOCS[10]]),
        (corpus_pipeline.keep_uncontaminated, [NULL, EMPTY, LONG, CLEAN_DOCS[10]] * 2),
        (corpus_pipeline.pack, [NULL, EMPTY, LONG, CLEAN_DOCS[10]] * 2),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, stage, kept
):
    folder = write_tables(
        tmp_path, TABLES | {"documents": [NULL, EMPTY, LONG, CLEAN_DOCS[10]] * 2}
    )
    result = stage(spark, read_table(spark, folder, "documents"), folder)
    if stage is corpus_pipeline.pack:
        actual = result.groupBy("doc_id").agg(
            F.sum("length"), F.count_if(F.col("piece") == 0)
        )
        encode = broadcast_tokenizer(spark)().encode
        assert_same_rows(
            actual, {(row[0], 2 * len(encode(row[1] or "").ids) + 2, 2) for row in kept}
        )
    else:
        assert_same_rows(result, kept)


@pytest.mark.parametrize(
    "query",
    [
        queries.chat_digests,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.simhash_groups,
        queries.packed_pieces,
        queries.url_verdicts,
        queries.hilbert_shards,
        queries.language_predictions,
        queries.embedding_groups,
        queries.page_texts,
        queries.common_line_removal,
        queries.best_collocations,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
