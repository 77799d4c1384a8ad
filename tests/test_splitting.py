import math
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.operators import splitting
from modelyard.operators.splitting import (
    SplitSpec,
    split_rows,
    compute_split_sizes,
    union_splits,
)
from modelyard.plans import preparation
from modelyard.queries import splits
from modelyard.queries.tables import load
from modelyard.runtime import BROADCAST_BYTES_CONF
from tests.support import NAN, assert_rows_equal, physical_plan, collect_rows, settings


@pytest.mark.parametrize(
    ("n", "ratios", "expected"),
    [
        (150, "0.75,0.125,0.125", [112, 19, 19]),
        (10, "0.75,0.125,0.125", [7, 1, 2]),
        (1000, "0.6,0.3,0.1", [600, 300, 100]),
        (100, "0.7, 0.2, 0.1", [70, 20, 10]),
        (100, "0.9,0.1", [90, 10]),
    ],
)
def test_compute_split_sizes(n, ratios, expected):
    assert list(compute_split_sizes(n, SplitSpec(ratios).shares()).values()) == expected


@given(n=st.integers(200, 10**15), val=st.integers(1, 45), test=st.integers(1, 45))
def test_split_sizes_sum_to_total_and_match_ratios_within_rounding(n, val, test):
    shares = {
        "train": Fraction(100 - val - test, 100),
        "val": Fraction(val, 100),
        "test": Fraction(test, 100),
    }
    sizes = compute_split_sizes(n, shares)
    assert sum(sizes.values()) == n
    assert all(abs(sizes[name] - n * share) < 2 for name, share in shares.items())


@pytest.mark.parametrize(
    "ratios",
    ["1.0", "0.25,0.25,0.25,0.25", "0.5,0.4", "1.2,-0.2", "0.8,0,0.2", "most,rest"],
)
def test_rejects_invalid_ratios(ratios):
    with pytest.raises(ValueError):
        SplitSpec(ratios)


def test_unshuffled_split_requires_order_by():
    with pytest.raises(ValueError, match="order_by"):
        SplitSpec(shuffle=False)


def test_three_ratios_without_validation_fall_back_with_a_warning():
    with pytest.warns(UserWarning, match="0.8,0.2"):
        assert compute_split_sizes(100, SplitSpec(validate=False).shares()) == {
            "train": 80,
            "test": 20,
        }


@pytest.mark.parametrize(("n", "empty"), [(0, "train and val and test"), (3, "val")])
@pytest.mark.parametrize(
    "spec", [SplitSpec(), SplitSpec(shuffle=False, order_by=["id"])]
)
def test_empty_split_raises_error(spark, spec, n, empty):
    with pytest.raises(ValueError, match=f"leave {empty} empty"):
        split_rows(spark.range(n), spec)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("key", [["id"], []], ids=["keyed", "keyless"])
@pytest.mark.parametrize("copies", [0, 400], ids=["few copies", "a third are copies"])
def test_shuffled_split_is_complete_exact_unbiased_and_deterministic(
    spark, key, copies
):
    values = [
        (i, NAN if i % 7 == 0 else None, {"k": i}) for i in range(1200 - copies)
    ] + [(3, None, {"k": 3})] * copies
    df = spark.createDataFrame(
        values, "id int, `odd.name` double, tags map<string, int>"
    )

    def split_and_collect(source_df, seed=42):
        return collect_rows(
            union_splits(split_rows(source_df, SplitSpec(key=key, seed=seed)))
        )

    result = split_and_collect(df)
    assert Counter(row[0] for row in result) == {"train": 900, "val": 150, "test": 150}
    assert_rows_equal([row[1:] for row in result], collect_rows(df))
    low_id_splits = [row[0] for row in result if row[1] < 600 - copies]
    assert abs(
        low_id_splits.count("train") / len(low_id_splits) - 0.75
    ) < 3 / math.sqrt(1200)
    assert_rows_equal(
        split_and_collect(df.orderBy(F.desc("id")).repartition(3)), result
    )
    assert Counter(row[:2] for row in split_and_collect(df, seed=7)) != Counter(
        row[:2] for row in result
    )


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_keep_together_groups_rows_by_key_regardless_of_skew(spark, hot_rows):
    df = (
        spark.range(2000)
        .union(spark.range(100))
        .union(spark.range(hot_rows).selectExpr("-1L AS id"))
    )
    result_df = union_splits(split_rows(df, SplitSpec(key=["id"], keep_together=True)))
    splits_per_key_df = result_df.groupBy("id").agg(
        F.count_distinct("split").alias("n")
    )
    assert splits_per_key_df.filter("n > 1").count() <= 2


def test_seeded_hash_is_independent_of_other_rows_and_query_plan(spark, monkeypatch):
    df = spark.range(2000).union(spark.range(100))
    expected = collect_rows(splitting._add_seeded_hash(df, 42))
    monkeypatch.setattr(splitting, "_COPIES_PER_BLOCK", 300)
    with settings(spark, {BROADCAST_BYTES_CONF: 0}):
        skewed_df = splitting._add_seeded_hash(
            df.union(spark.range(1000).selectExpr("-1L AS id")), 42
        )
    assert_rows_equal(skewed_df.filter("id >= 0"), expected)
    assert skewed_df.distinct().count() == skewed_df.count() == 3100


def test_string_keys_with_long_common_prefix_avoid_full_sort(spark):
    df = spark.range(20_000).selectExpr("concat('account-', id) AS name")
    _, bucket_sizes = splitting._assign_range_buckets(
        df, F.col("name"), SplitSpec().shares()
    )
    assert len(bucket_sizes) == 5 and bucket_sizes[1] + bucket_sizes[3] < 600


def test_split_plans_contain_no_shuffle_exchange(spark):
    for split_df in split_rows(spark.range(50_000), SplitSpec()).values():
        assert "Exchange" not in physical_plan(split_df)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("data_type", "ascending"),
    [
        ("double", [None, -math.inf, -1.5, 0.0, 2.0, math.inf, NAN]),
        ("string", [None, "", "Z", "account-1", "account-10", "account-2", "é"]),
        ("date", [None, *[date(1969 + year, 1, 1) for year in range(6)]]),
        ("boolean", [None, False, True]),
    ],
)
def test_ordered_split_is_exact_with_ties_and_duplicates(spark, data_type, ascending):
    sorted_rows = [
        (value, i // 2) for value in ascending for i in range(280 // len(ascending))
    ]
    df = spark.createDataFrame(sorted_rows[::-1], f"lead {data_type}, id int")
    sizes = compute_split_sizes(len(sorted_rows), SplitSpec().shares())
    expected_splits = [name for name, size in sizes.items() for _ in range(size)]
    result_df = union_splits(
        split_rows(df, SplitSpec(shuffle=False, order_by=["lead", "id"]))
    )
    assert_rows_equal(
        result_df,
        [(name, *row) for name, row in zip(expected_splits, sorted_rows, strict=True)],
    )


def test_resplitting_drops_stale_validation_table(spark, workspace):
    df = spark.range(100)
    preparation.split(workspace, df, SplitSpec("0.7,0.2,0.1"))
    preparation.split(workspace, df, SplitSpec("0.9,0.1"))
    tables = preparation.read_splits(workspace)
    assert {name: table.count() for name, table in tables.items()} == {
        "train": 90,
        "test": 10,
    }
    assert_rows_equal(union_splits(tables).drop("split"), collect_rows(df))


@pytest.mark.filterwarnings("ignore:Validation is off")
@pytest.mark.parametrize(
    ("query", "ratios", "lead"),
    [
        (splits.split_three_way, "0.75,0.125,0.125", "account_id"),
        (splits.split_two_way, "0.8,0.2", "account_id"),
        (splits.split_without_key, "0.9,0.1", "signed_up_at"),
    ],
)
def test_subscriber_splits_are_complete_exact_and_unbiased(
    spark, folder, query, ratios, lead
):
    result_df = query(spark, folder)
    shares = SplitSpec(ratios).shares()
    assert_rows_equal(
        result_df.drop("split"),
        collect_rows(load(spark, folder, "subscribers").select(*result_df.columns[1:])),
    )
    assignments = [
        row.split
        for row in result_df.orderBy(lead, F.xxhash64(*result_df.columns[1:])).collect()
    ]
    assert Counter(assignments) == compute_split_sizes(len(assignments), shares)
    first_half = assignments[: len(assignments) // 2]
    assert all(
        abs(first_half.count(name) / len(first_half) - share)
        < 3 / len(assignments) ** 0.5
        for name, share in shares.items()
    )
