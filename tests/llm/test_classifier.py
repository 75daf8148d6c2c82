import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyrank.llm import queries
from tallyrank.llm.attention import fit_attention
from tallyrank.llm.batches import sizes_to_offsets
from tallyrank.llm.classifier import train_classifier, sample_training_data, with_scores
from tallyrank.llm.inputs import read_table
from tallyrank.llm.passages import Bags, extract_passage_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    random_text,
    make_text_df,
)
from tests.support import to_multiset, table

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_noisy_text(seed, words_before, words_after):
    """Generate a synthetic document containing one low-quality passage."""
    noise = random_text(seed, 64).upper().replace(" ", "$$$ ")
    return f"{random_text(f'{seed} a', words_before)} {noise} {random_text(f'{seed} b', words_after)}"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.random((10, 5)), sizes_to_offsets([1, 4, 2, 3]))
    labels = np.array([0, 1, 1, 0.5])
    model = fit_attention(bags, labels)
    for weight in model.weights:
        weight += rng.normal(scale=0.4, size=weight.shape)

    def compute_loss():
        scores = model.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weight, gradient in zip(model.weights, model.gradient(bags, labels)):
        delta = 1e-7 * rng.normal(size=weight.shape)
        base_loss = compute_loss()
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weight -= delta


def test_attention_detects_noisy_passage_at_end_of_long_text():
    clean_texts = [random_text(n, 64 * (2 + n % 19)) for n in range(150)]
    noisy_texts = [make_noisy_text(n, 64 * (n % 9), 64 * (n % 11)) for n in range(150)]
    model = fit_attention(
        extract_passage_features(pa.array(clean_texts + noisy_texts)),
        np.repeat([1.0, 0.0], 150),
    )
    output = model.forward(
        extract_passage_features(
            pa.array([random_text("x", 2560), make_noisy_text("y", 2496, 0)])
        )
    )
    assert output.scores[0] > 0.9 and output.scores[1] < 0.3
    assert len(output.attention) == 80 and output.attention[-1] > 0.5


def test_features_are_independent_of_batching():
    lines = [
        "a a a a a a",
        "",
        "a a a a a a b",
        random_text(1, 130, 20),
        random_text(1, 130, 20),
    ]
    unbatched = Bags.concatenate(
        [extract_passage_features(pa.array([line])) for line in lines]
    )
    batched = extract_passage_features(pa.array(lines))
    assert batched.bounds.tolist() == unbatched.bounds.tolist() == [0, 1, 2, 3, 6, 9]
    assert np.array_equal(batched.features, unbatched.features)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, make_noisy_text(n, 0, 9) if n % 2 else random_text(n)) for n in range(60)
    ] + EDGE_CASE_ROWS
    labels = [(n, 1 - n % 2) for n in range(40)] * 2
    labels += [
        (None, 0),
        (0, None),
        (41, None),
        (1000, 0),
        (2000, 1),
        (2000, 0),
        (77_777, 0),
    ]
    docs = make_text_df(spark, rows).selectExpr("*", "'old' AS score", "0 AS label")
    model = train_classifier(docs, table(spark, LABEL_SCHEMA, labels))
    result = with_scores(docs, model).collect()
    assert to_multiset([row[:2] for row in result]) == to_multiset(rows)
    assert preserves_conflicting_columns(result)
    assert all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if not row.text}) == 1
    assert [row.score >= 0.7 for row in result[40:60]] == [True, False] * 10
    assert with_scores(make_text_df(spark, []), model).collect() == []


def test_all_documents_pass_without_labels(spark):
    docs = make_text_df(spark, EDGE_CASE_ROWS[:3])
    model = train_classifier(docs, table(spark, LABEL_SCHEMA, []))
    assert [row.score for row in with_scores(docs, model).collect()] == [1.0] * 3


@pytest.mark.parametrize(("documents", "size", "taken"), [(7, 1000, 7), (1000, 55, 5)])
def test_training_sample_respects_document_and_byte_limits(
    spark, documents, size, taken
):
    docs = make_text_df(spark, [(n % 30, "ten bytes.") for n in range(90)])
    labels = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(300)])
    assert (
        sample_training_data(docs, labels, "quality", documents, size, seed=0).count()
        == taken
    )


def test_query_predicts_held_out_labels(spark, sample_dir, tmp_path):
    labels = read_table(spark, sample_dir, "labels")
    flip_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels.selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    result = queries.quality_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    true_labels = {row.doc_id: row.quality for row in labels.collect()}
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
