"""Scalability tests for query plans, data skew and shuffle size on large fleets."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellfade import FeatureGroup, mean_correlation, pls_scores, unpack_parameters
from cellfade.operators import skew
from cellfade.operators.correlation.large_groups.ranking import map_ranked_blocks
from cellfade.operators.histograms import explode_histograms, peak_rows, start_errors
from cellfade.operators.peak_fit import repartition_for_fitting
from cellfade.operators.skew import GROUP_ROWS_SETTING, HeavyKeys, lookup_join, spread
from cellfade.plans import intake, matrices
from cellfade.queries.correlations import global_spearman_matrix
from cellfade.queries.selection import feature_groups_by_pack_type
from cellfade.schema import READOUT_ID, SOC_TIME, TARGET, VEHICLE
from cellfade.sources.inputs import READOUTS, SHAPE_READOUTS
from cellfade.sources.tables import Table
from cellfade.streaming import feed, readouts
from tests.support.compare import assert_rows
from tests.support.rows import to_spark
from tests.support.sessions import settings, measure_shuffle_bytes

N_ROWS = 30_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield readouts where a third duplicate one row, with the session set to split keys above 500 rows."""
    df = spark.range(N_ROWS, numPartitions=12).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    value_exprs = (
        f"double(id * {k} % 97) AS {name}"
        for k, name in enumerate([TARGET, *SOC_TIME.columns], 1)
    )
    conf = {
        GROUP_ROWS_SETTING: 500,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        yield df.selectExpr(
            f"string(id) AS {READOUT_ID}",
            "nullif(string(id % 1000), '0') AS van",
            *value_exprs,
        )


@pytest.fixture
def shuffled(spark):
    """Yield a function that measures shuffle bytes, with auto-broadcast off since only small tables qualify."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield lambda action: measure_shuffle_bytes(spark, action)


@pytest.fixture
def one_wide_shuffle(spark, large, shuffled):
    return shuffled(
        READOUTS.load(spark, str(large))
        .repartition(VEHICLE)
        .write.format("noop")
        .mode("append")
        .save
    )


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, re.MULTILINE))


def largest_partition_share(df) -> float:
    return (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        / N_ROWS
    )


def test_pls_scores_shuffles_once_and_prunes_columns(spark, tiny, plan_of):
    groups = [FeatureGroup(name, (name,)) for name in SOC_TIME.columns[:3]]
    plan = plan_of(pls_scores(READOUTS.load(spark, str(tiny)), groups))
    assert (
        count_operators(plan, "Scan"),
        count_operators(plan, "Exchange"),
        count_operators(plan, "Join"),
    ) == (1, 1, 0)
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    assert set(scanned_columns) == {READOUT_ID, VEHICLE, TARGET, *SOC_TIME.columns[:3]}


def test_mean_correlation_shuffles_rows_once_then_only_aggregates(spark, tiny, plan_of):
    plan = plan_of(
        mean_correlation(
            READOUTS.load(spark, str(tiny)), SOC_TIME.columns, "spearman"
        ).cells
    )
    assert re.findall(r"hashpartitioning\((\w+)#", plan) == [VEHICLE, "pair_no"]


@pytest.mark.parametrize("operator", [peak_rows, start_errors])
def test_peak_operators_avoid_shuffles_and_python_udfs(spark, tiny, plan_of, operator):
    plan = plan_of(operator(explode_histograms(READOUTS.load(spark, str(tiny)))))
    assert not any(
        count_operators(plan, name) for name in ("Exchange", "Python", "Arrow")
    )


def test_unpacking_parameter_subset_uses_whole_stage_codegen(spark, tiny, plan_of):
    plan = plan_of(
        unpack_parameters(
            SHAPE_READOUTS.load(spark, str(tiny)), [VEHICLE], SOC_TIME.parameters[:3]
        )
    )
    assert plan.count("Project [codegen id") == count_operators(plan, "Project") > 0


def test_double_arrays_are_written_without_dictionary_encoding(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "'car' AS van", "array(0.5D, NULL, id % 2) AS pars"
    )
    assert_rows(
        Table(spark, str(tmp_path)).write(df),
        [("car", (0.5, None, k % 2.0)) for k in range(1000)],
    )
    row_group = pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0)
    assert [row_group.column(k).has_dictionary_page for k in range(2)] == [True, False]


def test_heavy_key_filter_is_pushed_down_to_scan(spark, skewed, tmp_path, plan_of):
    df = skewed.withColumn(
        VEHICLE, F.expr(f"IF(int({READOUT_ID}) % 3 = 1, 'second', van)")
    )
    stored_df = Table(spark, str(tmp_path)).write(df)
    regular_df, heavy_df = HeavyKeys.find(stored_df, [VEHICLE]).split(stored_df)
    assert "PushedFilters: [Or(EqualTo(van,second),IsNull(van))]" in plan_of(heavy_df)
    n_heavy = df.where("van = 'second' OR van IS NULL").count()
    assert (regular_df.count(), heavy_df.count()) == (N_ROWS - n_heavy, n_heavy)


@pytest.mark.parametrize("limit", ["MAX_HEAVY_KEYS", "_MAX_NAMED_KEYS"])
def test_split_preserves_rows_when_heavy_keys_exceed_limit(skewed, monkeypatch, limit):
    monkeypatch.setattr(skew, limit, 1)
    df = skewed.withColumn(
        VEHICLE, F.expr(f"IF(int({READOUT_ID}) % 3 = 1, 'second', van)")
    )
    assert (
        sum(split_df.count() for split_df in HeavyKeys.find(df, [VEHICLE]).split(df))
        == N_ROWS
    )


def test_spread_repartitions_only_small_inputs(spark, tiny, plan_of):
    assert (
        count_operators(plan_of(spread(READOUTS.load(spark, str(tiny)))), "Exchange")
        == 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        assert (
            count_operators(
                plan_of(spread(READOUTS.load(spark, str(tiny)))), "Exchange"
            )
            == 0
        )


def test_heavy_key_is_split_across_partitions(skewed):
    assert largest_partition_share(skewed.repartition(VEHICLE)) > 1 / 3
    assert (
        largest_partition_share(HeavyKeys.find(skewed, [VEHICLE]).clustered(skewed))
        < 0.2
    )
    assert (
        largest_partition_share(
            pls_scores(skewed, [FeatureGroup("dauer_soc_1_s", SOC_TIME.columns)])
        )
        < 0.2
    )


def test_repartition_for_fitting_balances_partitions(spark, skewed):
    even_share = max(1 / spark.sparkContext.defaultParallelism, 1 / 16)
    assert largest_partition_share(repartition_for_fitting(skewed)) < 1.6 * even_share


def test_lookup_join_splits_heavy_key_and_preserves_rows(skewed):
    lookup_df = (
        skewed.select(VEHICLE)
        .distinct()
        .withColumn("label", F.expr("coalesce(van, 'none')"))
    )
    joined_df = lookup_join(skewed, lookup_df, [VEHICLE], "inner")
    assert largest_partition_share(joined_df) < 0.2
    assert_rows(
        joined_df.selectExpr("count(*)", "count_if(label = coalesce(van, 'none'))"),
        [(N_ROWS, N_ROWS)],
    )


def test_lookup_join_handles_skew_when_heavy_keys_exceed_limit(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 1)
    df = skewed.withColumn(
        VEHICLE, F.expr(f"IF(int({READOUT_ID}) % 3 = 1, 'second', van)")
    )
    joined_df = lookup_join(
        df,
        df.select(VEHICLE).distinct().withColumn("label", F.col(VEHICLE)),
        [VEHICLE],
        "inner",
    )
    assert largest_partition_share(joined_df) < 0.25
    assert_rows(
        joined_df.selectExpr("count(*)", "count_if(label <=> van)"), [(N_ROWS, N_ROWS)]
    )


def test_missing_values_in_one_heavy_key_do_not_inflate_shuffle_of_another(
    spark, shuffled
):
    rng = np.random.default_rng(0)
    columns = [f"x{k}" for k in range(30)]
    complete_pdf = pd.DataFrame(rng.random((6000, 30)), columns=columns).assign(
        van="endurance"
    )
    incomplete_pdf = (
        complete_pdf[columns][:600].mask(rng.random((600, 30)) < 0.03).assign(van=None)
    )

    def measure_shuffle(*vehicle_pdfs):
        df = to_spark(
            spark, pd.concat([complete_pdf[:1].assign(van="small"), *vehicle_pdfs])
        )
        return shuffled(
            lambda: mean_correlation(df, columns, "spearman").cells.collect()
        )

    with settings(spark, {GROUP_ROWS_SETTING: 500}):
        assert measure_shuffle(complete_pdf, incomplete_pdf) < 1.1 * (
            measure_shuffle(complete_pdf) + measure_shuffle(incomplete_pdf)
        )


@pytest.mark.parametrize("n_rows", [2_000, 20_000])
def test_ranked_block_size_is_bounded_despite_duplicates(spark, n_rows):
    values_expr = "array(double(IF(id % 3 = 0, 0, id))) AS values"
    df = spark.range(n_rows).selectExpr(
        values_expr, f"{n_rows}L AS group_rows", "array(0) AS alike"
    )
    with settings(spark, {GROUP_ROWS_SETTING: 500}):
        sizes_df = map_ranked_blocks(
            df, [], "1", lambda block: [{"n": [block.values.size]}], "n bigint"
        )
        assert_rows(sizes_df.selectExpr("sum(n)", "max(n) < 250"), [(n_rows, True)])


def test_pooled_spearman_avoids_shuffling_wide_rows_or_one_row_per_rank(
    spark, large, shuffled, one_wide_shuffle
):
    assert (
        shuffled(lambda: global_spearman_matrix(spark, str(large)).collect())
        < 2 * one_wide_shuffle
    )


def test_key_with_few_rows_per_partition_is_ranked_in_full_blocks(spark):
    exprs = (
        "'car' AS van",
        "array(double(id)) AS values",
        "900L AS group_rows",
        "array(0) AS alike",
    )
    df = spark.range(900, numPartitions=30).selectExpr(*exprs)
    sizes_df = map_ranked_blocks(
        df, [VEHICLE], "1", lambda block: [{"n": [block.values.size]}], "n bigint"
    )
    assert_rows(sizes_df, [("car", 900)])


def test_validation_shuffles_wide_rows_once(
    spark, large, tmp_path, shuffled, one_wide_shuffle
):
    shuffle_bytes = shuffled(
        lambda: intake.validate_readouts(spark, large.path("readouts"), str(tmp_path))
    )
    assert shuffle_bytes < 1.5 * one_wide_shuffle


def test_feature_groups_by_pack_type_shuffles_wide_rows_once(
    spark, large, shuffled, one_wide_shuffle
):
    assert (
        shuffled(lambda: feature_groups_by_pack_type(spark, str(large)).collect())
        < 1.7 * one_wide_shuffle
    )


def test_sampling_runs_before_wide_rows_are_shuffled(
    spark, large, tmp_path, shuffled, one_wide_shuffle
):
    shuffle_bytes = shuffled(
        lambda: matrices.estimate_field_matrix(
            spark, large.path("readouts"), str(tmp_path), at_least=1
        )
    )
    assert shuffle_bytes < 0.4 * one_wide_shuffle


@pytest.mark.parametrize("follows_changes", [False, True])
def test_small_batch_shuffle_does_not_grow_with_table_size(
    spark, large, tmp_path, shuffled, follows_changes
):
    rows = large.arrow("readouts")
    changes = rows.append_column("update_id", [np.arange(len(rows))])
    changes = changes.append_column("change_type", pa.repeat("upsert", len(rows)))

    def measure_shuffle(n_stored):
        input_dir = tmp_path / f"arrivals_{n_stored}"
        output_path = str(tmp_path / f"output_{n_stored}")
        input_dir.mkdir()

        def ingest_batch(start, end):
            pq.write_table(changes[start:end], input_dir / f"{end}.parquet")
            if follows_changes:
                return feed.follow_changes(
                    spark, large.path("lab_readouts"), str(input_dir), output_path
                )
            return readouts.take_in_readouts(spark, str(input_dir), output_path)

        ingest_batch(0, n_stored)
        ingest_batch(5, 15)
        return shuffled(lambda: ingest_batch(10, 20))

    assert measure_shuffle(12_000) < 1.2 * measure_shuffle(1_200) < 200_000
