"""Tests that sorting tasks get bounded input partitions, even with few cores."""

import random
from unittest import mock

import pytest

from tests.support import local, sale, session_settings, write_data_dir
from tillhouse.plans import inputs, models, sales


@pytest.fixture(scope="module")
def bulky_data(tmp_path_factory):
    """Write 40 MB of raw sales, using random region strings to pad the file."""
    rng = random.Random(1)
    rows = [sale(f"TXN{n}", region=rng.randbytes(2_000).hex()) for n in range(10_000)]
    return write_data_dir(tmp_path_factory.mktemp("bulky"), raw_sales=rows)


@pytest.mark.parametrize(
    ("plan", "module"),
    [
        (sales.sales_incremental_etl, "jobs.incremental"),
        (sales.sales_enrich_etl, "jobs.sales"),
        (inputs.clean_sales, "operators.cleaning"),
    ],
)
def test_sales_are_deduplicated_in_small_partitions(spark, bulky_data, plan, module):
    with (
        session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}),
        mock.patch(
            f"tillhouse.{module}.clean_sales", side_effect=InterruptedError
        ) as mock_clean,
    ):
        with pytest.raises(InterruptedError):
            plan(spark, bulky_data)
        raw_df = mock_clean.call_args.args[0]
        assert (raw_df.rdd.getNumPartitions(), raw_df.count()) == (3, 10_000)
        assert raw_df.sparkSession is spark
        assert inputs.table(spark, bulky_data, "raw_sales").rdd.getNumPartitions() == 1


def test_hit_rate_counts_purchases_in_small_partitions(spark, tmp_path):
    # Random product IDs pad the input to 40 MB.
    rng = random.Random(2)
    rows = [
        sale(f"TXN{n}", product_id=rng.randbytes(2_000).hex()) for n in range(10_000)
    ]
    data_dir = write_data_dir(tmp_path, raw_sales=rows)
    single_task_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    with (
        session_settings(spark, single_task_conf),
        mock.patch(
            "tillhouse.ml.recommendation.recommend", side_effect=InterruptedError
        ) as mock_recommend,
    ):
        with pytest.raises(InterruptedError):
            models.recommendation_hit_rate(spark, data_dir)
        history_df = mock_recommend.call_args.args[0]
        rows_per_task = local(
            history_df.selectExpr("spark_partition_id() AS task")
        ).task.value_counts()
    assert rows_per_task.sum() == 10_000 and rows_per_task.max() <= 5_500
    assert history_df.sparkSession is spark
