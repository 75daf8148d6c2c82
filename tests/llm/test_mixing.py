import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyrank.llm.mixing import MixConfig, permute, plan_mix
from tallyrank.llm.queries import cycling_weights
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, group_rows, table

WEIGHT_SCHEMA = "source string, weight double"


def reference_capped_targets(sizes, weights, max_epochs=3):
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= newly_capped


def make_unique_word_rows(source, n_docs):
    """Generate rows in which every word is unique and encodes its source and document id."""
    rng = random.Random(source)
    return [
        (
            doc_id,
            "\t".join(f"{source}-{doc_id}-{n}" for n in range(rng.randrange(1, 60))),
            source,
        )
        for doc_id in range(n_docs)
    ]


def test_sources_meet_redistributed_targets(spark, without_python, no_broadcasts):
    rows = [
        (i, random_text(i, 210 - i % 5 * 20), [None, "é", "Z", "b", "c"][i % 5])
        for i in range(300)
    ]
    rows += [(doc_id, text, "a") for doc_id, text in EDGE_CASE_ROWS]
    rows += [(500, random_text(0, 7), ""), (501, None, "😀")]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    usage = without_python(plan_mix(docs, cycling_weights(docs)).usage()).collect()

    doc_sizes = [(doc_id, len(words_of(text)), source) for doc_id, text, source in rows]
    assert to_multiset(
        [(row.doc_id, row.size, row.source) for row in usage]
    ) == to_multiset(doc_sizes)
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    source_sizes = {
        s: sum(row[1] for row in source_rows)
        for s, source_rows in group_rows(doc_sizes, lambda r: r[2]).items()
    }
    weights = dict(zip(["", "Z", "a", "b", "c", "é", "😀", None], [5, 2, 1] * 3))
    targets = reference_capped_targets(source_sizes, weights)
    assert (targets[""], targets["b"]) == (21, 27_000)
    for source, source_rows in group_rows(usage, lambda row: row.source).items():
        assert to_multiset(
            {(row.source_size, row.target) for row in source_rows}
        ) == to_multiset([(source_sizes[source], float(targets[source]))])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5


def test_blocks_documents_and_usage_are_consistent(spark, without_python):
    rows = (
        make_unique_word_rows("big", 400)
        + make_unique_word_rows("small", 100)
        + make_unique_word_rows("none", 9)
    )
    rows += [rows[400], (None, None, "big")]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    weights = [
        ("big", 1.0),
        ("small", 0.5),
        ("small", 0.5),
        ("none", None),
        ("absent", 9.0),
    ]
    mix = plan_mix(
        docs,
        table(spark, WEIGHT_SCHEMA, weights),
        MixConfig(block_words=7, shard_slots=50),
    )
    blocks = sorted(without_python(mix.blocks()).collect())
    mixed_docs = without_python(mix.documents()).collect()
    usage = mix.usage().collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_docs for word in words_of(row.text)
    )
    assert word_counts.total() == sum(row.taken for row in usage)
    assert preserves_conflicting_columns(mixed_docs)
    assert all(
        to_multiset([row[:3] for row in mixed_docs])[row] >= 2 for row in rows[400:410]
    )
    assert (
        max(count for word, count in word_counts.items() if word.startswith("big")) == 1
    )

    assert [block[:2] for block in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert {block.source for block in blocks} == {"big", "small"}
    assert all(
        word.startswith(block.source) for block in blocks for word in block.words
    )
    assert sum(len(block.words) != 7 for block in blocks) <= 4
    counts_by_shard = Counter(block.shard for block in blocks if block.source == "big")
    del counts_by_shard[blocks[-1].shard]
    assert statistics.variance(counts_by_shard.values()) == pytest.approx(
        50 * 0.5 * 0.5, rel=0.6
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = (
        make_unique_word_rows("a", 200)
        + make_unique_word_rows("b", 50)
        + [(None, random_text(1), "a")] * 3
    )
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    weights = table(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0)])
    baseline, repartitioned, reseeded = (
        to_multiset(plan_mix(df, weights, MixConfig(block_words=16, seed=seed)).spans)
        for df, seed in [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_permute_is_bijective(spark):
    cases = spark.sql("SELECT explode(array(1, 2, 3, 64, 1000)) AS size").selectExpr(
        "size", "explode(sequence(0, size - 1)) AS index"
    )
    permuted_cols = [permute(col("index"), col("size"), lit(key)) for key in (1, 2)]
    for size, rows in group_rows(
        cases.select("*", *permuted_cols).collect(), lambda r: r.size
    ).items():
        _, indices, first, second = zip(*rows)
        assert sorted(first) == sorted(second) == list(range(size))
        if size == 1000:
            assert abs(statistics.correlation(indices, first)) < 0.1
            assert abs(statistics.correlation(first, second)) < 0.1


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    usage = plan_mix(docs, cycling_weights(docs)).usage()
    assert to_multiset(usage) == to_multiset([(1, 0, 0, 0.0, 0, None)] * len(rows))


def test_mix_config_requires_positive_sizes():
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(block_words=0)
