"""Tests for MinHash, random-hyperplane LSH and the connected components step that both use."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from changeflow.errors import ConfigError
from changeflow.llm.components import connected_components
from changeflow.llm.embedding_dedup import SignTables, find_near_duplicate_vectors
from changeflow.llm.frames import BROADCAST_SETTING, ScratchSpace
from changeflow.llm.minhash import MinHash, near_duplicate_groups
from changeflow.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    path = random.Random(1).sample(range(-30, 30), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    edges_df = create_small_df(spark, edges, "id long, root long")
    expected = brute_force.find_component_roots(
        {vertex for edge in edges for vertex in edge}, edges
    )
    with ScratchSpace(edges_df, "test") as scratch:
        actual = collect_by_id(connected_components(edges_df, scratch).rows)
    assert actual == {
        vertex: root for vertex, root in expected.items() if vertex != root
    }


def test_shuffle_join_distributes_hot_key_across_partitions(spark, configure):
    configure({BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 9000, 1, 4).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with ScratchSpace(skewed_df, "test") as scratch:
        joined_df = scratch.store(skewed_df.select(col("id").alias("key"))).attach_to(
            skewed_df, "key"
        )
        partition_sizes = collect_by_id(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        ).values()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000


def test_minhash_matches_brute_force_near_threshold_in_large_buckets(
    spark, either_join
):
    base_text = generate_text(200, 1)
    long_text = generate_text(30_000, 2)
    shared_prefix = generate_text(60, 3)
    chain = [generate_text(300, 4)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 5, step))
    texts = [
        *(replace_random_words(base_text, 1 + seed % 7, seed) for seed in range(120)),
        *(f"{shared_prefix} {generate_text(12, seed)}" for seed in range(10, 50)),
        *chain[::-1],
        *[base_text.upper().replace(" ", "\t\n")] * 30,
        *(
            long_text,
            replace_random_words(long_text, 200, 1),
            " ".join(long_text.split()[:15_000]) + " " + generate_text(15_000, 5),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 5, 80)
    assert 50 < sum(is_retained for _, _, is_retained in expected.values()) < 150
    assert (
        collect_by_id(
            near_duplicate_groups(documents(spark, texts), MinHash(block_size=16))
        )
        == expected
    )


def test_minhash_matches_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    ]
    result_df = near_duplicate_groups(
        documents(spark, texts), MinHash(shingle_words=1, min_percent=85)
    )
    assert collect_by_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_embedding_dedup_handles_large_buckets_duplicates_and_invalid_vectors(
    spark, either_join
):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(24)
    cluster = [
        centre + rng.standard_normal(24) * noise_scale
        for noise_scale in np.linspace(0.05, 0.6, 120)
    ]
    arc = [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(7)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, *centre[1:]],
        [math.nan, *centre[1:]],
        [-math.inf, *centre[1:]],
    ]
    vectors = [
        *map(
            list,
            [
                *cluster,
                *[centre] * 30,
                3 * centre,
                -centre,
                *rng.standard_normal((60, 24)),
            ],
        ),
        *arc,
        *invalid_vectors * 2,
    ]
    result_df = find_near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors), VECTORS_SCHEMA),
        miss_rate=1e-8,
        block_size=40,
    )
    assert collect_by_id(result_df) == brute_force.near_vectors(
        dict(enumerate(vectors)), 0.9
    )


def test_embedding_dedup_has_high_recall_above_threshold_and_no_matches_below(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.9001] * 300 + [0.8999] * 100:
        u, v = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        vectors += [
            list(1e200 * u),
            list(1e-200 * (cosine * u + math.sqrt(1 - cosine**2) * v)),
        ]
    link_counts = collect_by_id(
        find_near_duplicate_vectors(
            create_small_df(spark, enumerate(vectors), VECTORS_SCHEMA)
        ),
        "n_links",
    )
    assert sum(link_counts[vec_id] for vec_id in range(600)) >= 0.99 * 600
    assert not any(link_counts[vec_id] for vec_id in range(600, 800))


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_lsh_sizing_meets_target_miss_rate(vectors):
    lsh = SignTables.sized_for(vectors, 0.9, 1e-4, seed=1)
    assert (1 - (1 - math.acos(0.9) / math.pi) ** lsh.bits) ** lsh.tables <= 1e-4
    assert vectors / 2**lsh.bits <= 256


def test_minhash_rejects_invalid_config():
    with pytest.raises(ConfigError):
        MinHash(min_percent=0)
