"""Compare distributed exact quantiles and sketch estimates with NumPy and exact counts."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from tillhouse.operators.profiling import histogram
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.sketches import AMOUNT_QUANTILES
from tillhouse.plans import dashboard
from tillhouse.plans.inputs_sql import KEPT
from tillhouse.sources.tables import create_literal_df

QUANTILES = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.95, "most": 1.0}


@pytest.mark.parametrize("accuracy", [20, 500, 10_000])
def test_exact_quantiles_do_not_depend_on_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.lognormal(3, 3, 60_001),
        "one value is a third": np.append(
            rng.normal(size=20_000), np.full(10_000, 0.1)
        ),
        "two values": np.repeat([1.0, 2.0], 15_000),
        "sorted": np.arange(1_002.0),
        "pair": np.array([1.0, 4.0]),
        None: np.array([-5.0]),
    }
    samples = pd.concat(
        pd.DataFrame({"name": name, "x": values}) for name, values in groups.items()
    )
    df = spark.createDataFrame(pa.Table.from_pandas(samples, preserve_index=False))
    with_nulls_df = df.union(create_literal_df(spark, [("pair", None)], df.schema))
    assert_same_rows(
        collect_tuples(
            exact_quantiles(with_nulls_df, "x", QUANTILES, ["name"], accuracy)
        ),
        [
            (name, *np.quantile(x, list(QUANTILES.values())).tolist())
            for name, x in groups.items()
        ],
    )


def test_histogram_widens_range_for_constant_column(spark):
    bins_df = histogram(
        create_literal_df(spark, [(3.0,), (3.0,)], "x double"), "x", bins=2
    )
    assert collect_tuples(bins_df) == [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts_sql = f"""
        WITH {KEPT},
        dated AS (SELECT *, make_date(year, month, day)::VARCHAR AS landed FROM kept)
        SELECT period, region, count(*) AS orders, count(DISTINCT customer_id) AS customers,
            count(DISTINCT product_id) AS products
        FROM (SELECT *, unnest([landed, landed[1:7], 'all']) AS period FROM dated) GROUP BY ALL
    """
    expected = {
        row[:2]: row[2:] for row in collect_tuples(run_sql(data_dir, exact_counts_sql))
    }
    summary = collect_tuples(dashboard.approx_distinct_summary(spark, data_dir))
    assert len(summary) == len(expected)
    for period, region, orders, *estimates in summary:
        expected_orders, *exact_counts = expected[period, region]
        assert orders == expected_orders
        assert estimates == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    amounts_sql = f"WITH {KEPT} SELECT region, list_sort(list(total_amount)) FROM kept GROUP BY ALL"
    amounts_by_region = dict(collect_tuples(run_sql(data_dir, amounts_sql)))
    summary = collect_tuples(dashboard.approx_amount_quantiles(spark, data_dir))
    assert len(summary) == len(amounts_by_region)
    for region, count, min_amount, *estimates, max_amount in summary:
        amounts = amounts_by_region[region]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for estimate, quantile in zip(estimates, AMOUNT_QUANTILES.values()):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
