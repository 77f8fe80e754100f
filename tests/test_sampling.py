"""Tests for row selection, sampling, train/test splits and cross-validation folds."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from flightlens.functions.draws import seeded_hash
from flightlens.operators import sampling
from flightlens.operators.selection import Period, filter_min_support
from flightlens.plans import common_sql, links_sql, training_data, training_data_sql
from flightlens.sources.frames import create_literal_df
from tests.helpers import collect_by_flight_id, sql, values


def make_strata_df(spark, sizes):
    origins = [
        None if size == max(sizes) else str(size) for size in sizes for _ in range(size)
    ]
    return create_literal_df(spark, enumerate(origins), "flight_id long, origin string")


@pytest.mark.parametrize(
    ("text", "period"),
    [
        ("2018", Period(date(2018, 1, 1), date(2018, 12, 31))),
        ("2019:1,2", Period.of_year(2019, (1, 2))),
        ("2018-08-13", Period.of_day(date(2018, 8, 13))),
        ("2018-12-30..2019-01-02", Period(date(2018, 12, 30), date(2019, 1, 2))),
    ],
)
def test_period_parses_supported_formats(text, period):
    assert Period.parse(text) == period


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2019-01-02..2019-01-01")


def test_min_support_threshold_is_exclusive(spark):
    filtered_df = filter_min_support(
        make_strata_df(spark, [30, 31, 40]), ["origin"], 30
    )
    assert Counter(values(filtered_df, "origin")) == {"31": 31, None: 40}


def test_stratified_sample_stays_just_under_the_fraction(spark):
    sample_df = sampling.stratified_sample(
        make_strata_df(spark, [10, 11, 20, 21, 30, 100])
    )
    assert Counter(values(sample_df, "origin")) == {
        "11": 1,
        "20": 1,
        "21": 2,
        "30": 2,
        None: 9,
    }


def test_stratified_sample_treats_one_third_as_exact_fraction(spark):
    assert (
        sampling.stratified_sample(
            make_strata_df(spark, [3000]), fraction=1 / 3
        ).count()
        == 999
    )


def test_exact_split_assigns_lowest_hashes_to_train_on_large_input(spark):
    df = spark.range(300_001).withColumnRenamed("id", "flight_id")
    train_df = sampling.rows_of(sampling.exact_split(df, seed=3), sampling.TRAIN)
    expected_df = df.orderBy(seeded_hash(3, "flight_id")).limit(210_000)
    assert (
        train_df.count() == train_df.join(expected_df, "flight_id").count() == 210_000
    )


@pytest.mark.parametrize(("size", "train"), [(1, 0), (9, 6), (90, 63)])
def test_exact_split_sizes(spark, size, train):
    split_names = values(
        sampling.exact_split(make_strata_df(spark, [size])), sampling.SPLIT_COLUMN
    )
    assert (split_names.count("train"), split_names.count("test")) == (
        train,
        size - train,
    )


def test_folds_are_balanced_within_each_stratum(spark):
    folds_df = sampling.assign_stratified_folds(
        make_strata_df(spark, [13, 52]), ["origin"], folds=5, seed=1
    )
    fold_sizes = Counter(values(folds_df, "origin", "fold"))
    assert [fold_sizes["13", fold] for fold in range(5)] == [3, 3, 3, 2, 2]
    assert [fold_sizes[None, fold] for fold in range(5)] == [11, 11, 10, 10, 10]


@pytest.mark.parametrize(
    "draw", [sampling.random_split, sampling.exact_split, sampling.stratified_sample]
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, draw):
    df = make_strata_df(spark, [150, 250])
    baseline_rows = set(draw(df).collect())
    assert (
        set(draw(df.orderBy(F.desc("flight_id")).repartition(7)).collect())
        == baseline_rows
    )
    assert set(draw(df, seed=99).collect()) != baseline_rows


def test_holdout_split_covers_year_and_is_unbiased_by_completeness(spark, medium_data):
    split_df = training_data.holdout_split(spark, medium_data)
    expected = sql(
        medium_data,
        f"WITH {common_sql.FLIGHTS_CTE} SELECT flight_id, {common_sql.COMPLETE_CASE_PREDICATE} "
        "FROM flights WHERE flight_year = 2018",
    )
    assert collect_by_flight_id(split_df, "is_complete") == dict(
        zip(*expected.to_pydict().values())
    )
    for _, splits in split_df.toPandas().groupby("is_complete").split_name:
        assert (
            abs((splits == "train").sum() - 0.8 * len(splits))
            <= 2 * math.sqrt(len(splits)) + 2
        )


def test_exact_size_split_divides_modelling_set_proportionally(spark, medium_data):
    split_pdf = training_data.exact_size_split(spark, medium_data).toPandas()
    expected_ids = sql(medium_data, training_data_sql.MODELLING_SET)[
        "flight_id"
    ].to_pylist()
    assert sorted(split_pdf.flight_id) == sorted(expected_ids)
    assert (split_pdf.split_name == "train").sum() == 7 * len(expected_ids) // 10
    for column in ("airline", "flight_month", "is_late"):
        for _, splits in split_pdf.groupby(column).split_name:
            size = len(splits)
            assert (
                abs((splits == "train").sum() - 0.7 * size) <= 2.5 * math.sqrt(size) + 2
            )


def test_origin_sample_returns_unmodified_linked_flights(spark, awkward_data):
    sample_df = training_data.stratified_origin_sample(spark, awkward_data)
    population = sql(
        awkward_data,
        f"SELECT {', '.join(sample_df.columns)} FROM ({links_sql.LINKED_FLIGHTS}) "
        "WHERE dep_delay IS NOT NULL AND dep_delay_pre IS NOT NULL",
    ).to_pylist()
    sampled_rows = sample_df.toArrow().to_pylist()
    assert all(row in population for row in sampled_rows)
    stratum_sizes = Counter(row["origin"] for row in population)
    assert Counter(row["origin"] for row in sampled_rows) == Counter(
        {origin: math.ceil(size / 10) - 1 for origin, size in stratum_sizes.items()}
    )
