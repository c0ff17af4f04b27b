import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from creaseline.llm import vector_search
from creaseline.llm.queries import nearest_vectors
from creaseline.llm.vector_search import build_index, top_k


def create_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "vector": pa.array(vectors, pa.list_(pa.int64())),
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(["id", "pivot", "score"], columns["vec_id"]))
    )


def brute_force_knn(queries, rows, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


def test_top_k_matches_brute_force_with_clusters_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-40, 40, (8, 3))[rng.integers(8, size=1500)] + rng.integers(
        -4, 5, (1500, 3)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result_df = top_k(
        build_index(create_vectors_df(spark, rows), sample_size=200, annulus_size=40),
        create_vectors_df(spark, rows[:600]),
        7,
    )
    assert sorted(result_df.collect()) == brute_force_knn(rows[:600], rows, 7)


def test_search_bound_prunes_distant_rings(monkeypatch):
    angles = np.linspace(0, np.pi, 4096)
    points = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    scored_counts = []
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda a, b: scored_counts.append(len(b)) or a @ b.T,
    )
    probe = {
        "query": 0,
        "id": 1025,
        "vector": points[1025].tolist(),
        "distance": distances[1025],
        "floor": -(2**62),
    }
    neighbors = vector_search._search_annulus(
        pa.array([probe]), np.arange(4096), distances, points, 6
    )
    assert sorted(neighbors["vec_id"].to_pylist()) == [
        1022,
        1023,
        1024,
        1026,
        1027,
        1028,
    ]
    assert sum(scored_counts) == 512


def test_top_k_handles_nulls_duplicates_ragged_vectors_and_large_values(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**31 + 1, 5, 1]),
        (5, [2**30 + 1, -3]),
        *[(6, [-1, -1])] * 2,
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])]
    )
    assert sorted(
        top_k(build_index(vectors_df), vectors_df).collect()
    ) == brute_force_knn(valid_rows[:-1], valid_rows, 10)


def test_empty_index_returns_no_rows(spark):
    assert (
        top_k(
            build_index(create_vectors_df(spark, [])),
            create_vectors_df(spark, [(1, [1])]),
        ).collect()
        == []
    )


def test_nearest_vectors_floor_quantizes_embeddings_and_skips_non_finite(
    spark, tmp_path
):
    embeddings = {
        0: [0.5, -0.0001],
        1: [1, 1],
        2: [np.nan, 1],
        3: [1, -np.inf],
        4: None,
    }
    embeddings |= {100: [np.inf, 0], 200: [None, 1]}
    table = pa.table(
        {
            "vec_id": list(embeddings),
            "embedding": pa.array(embeddings.values(), pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert nearest_vectors(spark, str(tmp_path)).collect() == [(0, 1, 1, 511 * 1024)]
