from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from creaseline.llm.sharding import (
    assign_shards,
    sample_multivariate_hypergeometric,
    sample_contingency_table,
    write_shards,
)
from tests.llm.corpus import (
    collect_and_check_rows,
    create_documents_df,
    make_edge_case_rows,
)


def test_contingency_table_preserves_margins_and_is_hypergeometric():
    rng = np.random.default_rng(0)
    row_totals = np.array([5, 0, 12, 3])
    column_totals = np.array([7, 7, 6])
    samples = np.array(
        [sample_contingency_table(row_totals, column_totals, rng) for _ in range(4000)]
    )
    assert (samples.sum(axis=2) == row_totals).all() and (
        samples.sum(axis=1) == column_totals
    ).all()
    assert samples.mean(axis=0) == pytest.approx(
        np.outer(row_totals, column_totals) / 20, abs=0.06
    )
    expected_variance = np.outer(
        row_totals * (20 - row_totals), column_totals * (20 - column_totals)
    ) / (20 * 20 * 19)
    assert samples.var(axis=0) == pytest.approx(expected_variance, rel=0.1)


def test_hypergeometric_sampling_supports_populations_above_numpy_limit():
    rng = np.random.default_rng(0)
    population = np.array([3, 1]) * 10**10
    sample_size = 2 * 10**10
    samples = np.array(
        [
            sample_multivariate_hypergeometric(population, sample_size, rng)
            for _ in range(2000)
        ]
    )
    expected_std = (sample_size * 0.75 * 0.25 * 0.5) ** 0.5
    assert (samples.sum(axis=1) == sample_size).all()
    assert samples[:, 0].mean() == pytest.approx(
        0.75 * sample_size, abs=0.1 * expected_std
    )
    assert samples[:, 0].std() == pytest.approx(expected_std, rel=0.1)


def test_shards_are_balanced_and_shuffled_regardless_of_partitioning(spark):
    input_df = spark.range(10_007).withColumn(
        "details", create_map(lit("third"), col("id") % 3 == 0)
    )

    def collect_assignments(df, seed):
        return (
            assign_shards(df, 24, seed=seed)
            .select("id", "shard", "slot")
            .toPandas()
            .set_index("id")
            .sort_index()
        )

    assignments = collect_assignments(input_df, 0)
    for shard, shard_rows in assignments.groupby("shard"):
        assert sorted(shard_rows.slot) == list(range(416 + (shard < 23)))
    assert (
        abs(
            np.corrcoef([assignments.index, assignments.shard, assignments.slot])
            - np.eye(3)
        ).max()
        < 0.04
    )
    counts = np.histogram2d(assignments.index, assignments.shard, (20, 24))[0]
    assert ((counts - counts.mean()) ** 2 / counts.mean()).sum() == pytest.approx(
        19 * 23, rel=0.25
    )
    assert collect_assignments(input_df.repartition(7), 0).equals(assignments)
    assert (collect_assignments(input_df, 1).shard == assignments.shard).mean() < 0.06


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = make_edge_case_rows(0)
    docs = create_documents_df(spark, rows, clashing=True).withColumn(
        "slot", lit("old")
    )
    write_shards(assign_shards(docs, 24), str(tmp_path / "out"))
    actual = collect_and_check_rows(spark.read.parquet(str(tmp_path / "out")))
    assert Counter(tuple(row.values())[:4] for row in actual) == Counter(rows)
    assert sorted((row["shard"], row["slot"]) for row in actual) == [
        (shard, 0) for shard in range(len(rows))
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, []), 0)
