import os
from collections import Counter

import corpus_pipeline
from tallyrank.llm.inputs import SCHEMAS, read_table
from tallyrank.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import table


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    input_docs = read_table(spark, data_dir, "documents").collect()
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, data_dir, "labels").collect()
    }
    high_quality_docs = [doc for doc in input_docs if labels.get(doc.doc_id) == 1]
    original = max(high_quality_docs, key=lambda doc: doc.n_chars)
    # Inject synthetic boilerplate, duplicates and corrupted text.
    boilerplate = "Printed on day {} by the office of records."
    rows = [
        (doc.doc_id, f"{doc.text}\n{boilerplate.format(doc.doc_id)}", *doc[2:])
        for doc in input_docs
    ]
    injected_texts = [
        original.text,
        replace_random_words(original.text, 0, 3),
        original.text.replace(" ", "### "),
    ]
    rows += [
        (*row, None, None, None)
        for row in [*enumerate(injected_texts, 5000), *EDGE_CASE_ROWS]
    ]

    docs_df = table(spark, SCHEMAS["documents"], rows + rows[:3])
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == table(spark, SCHEMAS["documents"], []).dtypes
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        results.append(docs_df.collect())
    accepted, stripped, deduplicated, mixed, packed = results
    accepted_ids, stripped_ids, deduplicated_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in result} for result in results
    )

    assert accepted_ids >= stripped_ids >= deduplicated_ids >= mixed_ids == packed_ids
    assert (
        accepted_ids >= {doc.doc_id for doc in high_quality_docs}
        and 5002 not in accepted_ids
    )
    assert (
        len({row.text for row in stripped if "office of records" in (row.text or "")})
        == 1
    )
    assert stripped_ids >= {original.doc_id, 5000, 5001}
    assert deduplicated_ids & {original.doc_id, 5000, 5001} == {original.doc_id}
    assert len(deduplicated) > 0.75 * len(accepted)

    def count_words_by_source(result):
        return Counter(row.source for row in result for _ in words_of(row.text))

    before = count_words_by_source(deduplicated)
    after = count_words_by_source(mixed)
    assert before != after and abs(before.total() - after.total()) <= len(before)
    assert all(after[source] <= 3 * before[source] for source in after)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert sum(row.piece == 0 for row in packed) == len(mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
