"""Test sketches against exact results, and models against simple baselines on held-out orders."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aislewise.plans.supply import delay_risk, demand, forecast, queries
from aislewise.plans.supply.curation import clean_orders
from aislewise.plans.supply.sql import CURATE_INVENTORY_SQL, CURATE_SUPPLY_ORDERS_SQL
from aislewise.sources.tables import load_table
from tests.support.records import order
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, run_sql


def load_dated_orders(data_dir):
    return (
        run_sql(CURATE_SUPPLY_ORDERS_SQL, data_dir)
        .to_pandas()
        .dropna(subset="order_date")
    )


def test_cost_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""SELECT supplier, list_sort(list(transport_cost))
                FROM ({CURATE_INVENTORY_SQL}) WHERE transport_cost > 0 GROUP BY ALL"""
    costs_by_supplier = dict(collect_rows(run_sql(exact_sql, data_dir)))

    rows = collect_rows(queries.transport_cost_percentiles(spark, data_dir))

    assert_same_rows(
        [row[:2] for row in rows],
        [(supplier, len(costs)) for supplier, costs in costs_by_supplier.items()],
    )
    for supplier, count, *estimates in rows:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(costs_by_supplier[supplier], estimate) + 1
            max_rank = bisect_right(costs_by_supplier[supplier], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_product_count_is_exact_below_sketch_capacity(spark, data_dir):
    exact_sql = f"""SELECT region, date_trunc('month', order_date)::DATE AS order_month, count(*),
                    count(DISTINCT product)
                FROM ({CURATE_SUPPLY_ORDERS_SQL})
                WHERE product IS NOT NULL AND order_date IS NOT NULL
                GROUP BY ROLLUP (region, order_month)"""

    assert_same_rows(
        queries.distinct_products_approx(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_saturated_sketches_are_bounded_accurate_and_duplicate_insensitive(spark):
    orders = spark.range(200_000).select(
        F.lit("R").alias("region"),
        F.lit(date(2024, 1, 1)).alias("order_date"),
        F.col("id").cast("string").alias("product"),
    )

    sketches = demand.build_monthly_product_sketches(orders.coalesce(1))
    sketches_with_duplicates = demand.build_monthly_product_sketches(
        orders.union(orders).repartition(5)
    )

    estimates = demand.estimate_distinct_products(sketches).union(
        demand.estimate_distinct_products(sketches_with_duplicates)
    )
    [(estimate,)] = collect_rows(estimates.select("distinct_products").distinct())
    assert estimate == pytest.approx(200_000, rel=0.05)
    assert len(sketches.first().products) <= 128 * 1024


def test_delay_model_outperforms_warehouse_delay_rate_baseline(spark, sample_tables):
    orders = load_dated_orders(sample_tables).query("delivery_time_days > 0")
    orders = orders.assign(delayed=orders.delivery_time_days > 5)
    is_held_out = orders.order_date > orders.order_date.max() - timedelta(56)
    training = orders[~is_held_out]

    scored = queries.delay_risk_model(spark, sample_tables).toArrow().to_pandas()

    compared_columns = list(scored.columns.drop("probability"))
    assert_same_rows(
        list(scored[compared_columns].itertuples(index=False)),
        list(orders.loc[is_held_out, compared_columns].itertuples(index=False)),
    )
    delay_rates = scored.warehouse.map(training.groupby("warehouse").delayed.mean())
    baseline = delay_rates.fillna(training.delayed.mean())
    assert scored.probability.between(0, 1).all()
    brier_scores = [
        ((predicted - scored.delayed) ** 2).mean()
        for predicted in (scored.probability, baseline)
    ]
    assert brier_scores[0] < brier_scores[1]


def test_delay_model_does_not_leak_held_out_labels(spark, awkward_tables):
    orders = clean_orders(load_table(spark, awkward_tables, "supply_orders_raw"))
    delayed_since_june = F.when(F.col("order_date") >= "2024-06-01", "Delayed")
    relabelled = orders.withColumn(
        "delivery_status", F.coalesce(delayed_since_june, "delivery_status")
    )

    original_scores, relabelled_scores = map(
        delay_risk.backtest_delay_model, (orders, relabelled)
    )

    assert (
        original_scores.where("NOT delayed").count()
        > relabelled_scores.where("NOT delayed").count()
        == 0
    )
    assert (
        original_scores.where("probability BETWEEN 0 AND 1").count()
        == original_scores.count()
    )
    assert_same_rows(original_scores.drop("delayed"), relabelled_scores.drop("delayed"))


def test_forecast_outperforms_warehouse_weekday_mean_baseline(spark, sample_tables):
    orders = load_dated_orders(sample_tables).query("order_qty > 0")
    last_day = orders.order_date.max()
    training_warehouses = orders.warehouse[
        orders.order_date <= last_day - timedelta(28)
    ].unique()
    units = orders.pivot_table(
        "order_qty", "warehouse", "order_date", "sum", fill_value=0
    )
    units = units.reindex(
        index=sorted(training_warehouses),
        columns=pd.date_range(end=last_day, periods=84).date,
        fill_value=0,
    )
    history = units.iloc[:, :56]
    actual = units.iloc[:, 56:]
    baseline = history.to_numpy().reshape(-1, 8, 7).mean(axis=1, keepdims=True)

    result = queries.warehouse_demand_forecast(spark, sample_tables)

    expected = [(*key, actual_units) for key, actual_units in actual.stack().items()]
    assert_same_rows(result.drop("forecast_units"), expected)
    result_pdf = result.toArrow().to_pandas()
    assert (result_pdf.forecast_units >= 0).all()
    baseline_error = ((actual.to_numpy().reshape(-1, 4, 7) - baseline) ** 2).sum()
    assert (
        (result_pdf.forecast_units - result_pdf.actual_units) ** 2
    ).sum() < baseline_error


def test_forecast_reproduces_weekly_seasonality_regardless_of_held_out_data(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(8)]
    sales = [("Mondays", day, 70) for day in mondays]
    sales += [("Fridays", day + timedelta(4), 7) for day in mondays]
    sales += [("Closed", date(2023, 1, 1), 5), ("New", date(2024, 3, 3), 5)]
    sales += [("Mondays", date(2024, 3, 3), 999)]
    records = [
        order("A", warehouse=w, order_date=str(d), order_qty=str(n))
        for w, d, n in sales
    ]

    result = forecast.backtest_forecast(
        clean_orders(make_raw_table(spark, "supply_orders_raw", records)),
        horizon_days=7,
    )

    assert result.count() == 3 * 7
    assert_same_rows(
        result.where("actual_units > 0 OR forecast_units > 1e-9"),
        [
            ("Mondays", date(2024, 2, 26), 0, 70.0),
            ("Fridays", date(2024, 3, 1), 0, 7.0),
            ("Mondays", date(2024, 3, 3), 999, 0.0),
        ],
    )
