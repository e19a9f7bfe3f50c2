"""Check that operators return the same results when tasks fail midway and are retried, as after executor loss."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

from shardshift.llm.exact_dedup import exact_duplicates
from shardshift.llm.jaccard_join import near_duplicate_groups
from shardshift.llm.passage_dedup import remove_repeated_passages
from tests.llm.test_jaccard_join import generate_near_duplicates
from tests.support import assert_rows, create_df, collect_rows


@pytest.mark.parametrize(
    "operator", [exact_duplicates, remove_repeated_passages, near_duplicate_groups]
)
def test_results_are_unchanged_by_task_retries(spark, operator):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch[len(batch) // 2 :]

    docs_df = create_df(
        spark,
        "doc_id long, text string",
        generate_near_duplicates(random.Random(4), 150),
    ).repartition(2)
    assert_rows(
        operator(docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)),
        collect_rows(operator(docs_df)),
    )
