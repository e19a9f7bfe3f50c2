from __future__ import annotations

from collections import Counter
from pathlib import Path

import corpus_pipeline
from shardshift.llm import queries
from shardshift.workspace import materialize, new_folder
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.llm.test_exact_dedup import brute_force_dedup
from tests.llm.test_jaccard_join import build_shingles, brute_force_similar_pairs
from tests.support import assert_rows, create_df, collect_rows

EDGE_CASE_ROWS = [
    (None, "a text without an id", None, None, None),
    (5001, None, "en", "src1", 0),
    (5002, "", "en", None, 0),
    *[(5003, "a row that came twice", "en", "src2", 21)] * 2,
    (5004, " ".join(map(str, range(100_000))), "en", "src3", None),
]


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    docs_df = with_conflicting_columns(
        docs_df.union(create_df(spark, docs_df.schema.toDDL(), EDGE_CASE_ROWS))
    )
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    *document_dfs, tokens_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in document_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        collect_rows(df.select("doc_id", "text")) for df in document_dfs
    )

    toxic_ids = {
        row[0]
        for row in collect_rows(
            queries.compute_toxicity_scores(spark, sample_dir).filter("predicted = 1")
        )
    }
    assert toxic_ids and Counter(non_toxic) == Counter(
        row for row in raw if row[0] not in toxic_ids
    )
    assert Counter(exact_deduped) == Counter(
        row for row, _, _, is_kept in brute_force_dedup(non_toxic) if is_kept
    )
    component_ids = find_connected_components(
        brute_force_similar_pairs(
            {
                doc_id: build_shingles(text)
                for doc_id, text in exact_deduped
                if doc_id is not None
            }
        )
    )
    assert component_ids and Counter(near_deduped) == Counter(
        row for row in exact_deduped if component_ids.get(row[0], row[0]) == row[0]
    )
    plan_df = queries.plan_corpus_mix(
        document_dfs[3], queries.read_table(spark, sample_dir, "labels")
    )
    copies_by_id = dict(collect_rows(plan_df.select("doc_id", "copies")))
    assert Counter(mixed) == Counter(
        {row: copies_by_id[row[0]] for row in near_deduped}
    )
    assert_rows(
        tokens_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in mixed],
    )


def test_empty_input_returns_no_rows_and_leaves_only_stage_outputs(
    spark, sample_dir, tmp_path
):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    workspace_dir = Path(new_folder(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(workspace_dir.glob("*"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
    output_names = [
        path.name.rpartition("-")[0]
        for path in set(workspace_dir.glob("*")) - existing_paths
    ]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)
