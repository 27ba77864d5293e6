"""Test models for accuracy on held-out data, data leakage and edge-case handling."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.models import categories, forecast, lapse, recommendations
from tallyhouse.plans import learning
from tallyhouse.plans.registry import discover_jobs
from tallyhouse.sources.inputs import InputTables
from tests import messy
from tests.support import query_duckdb, rows

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def sample(spark, data_root) -> InputTables:
    return InputTables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def past_orders(sample):
    return sample["sales_orders"].where(col("order_date") < CUTOFF).repartition(5)


@pytest.mark.parametrize("job", discover_jobs(learning))
def test_empty_and_messy_tables_give_finite_results(new_shop, job):
    assert new_shop().run(job).count() == 0
    result = messy.populate_shop(new_shop(), seed=4).run(job).collect()
    assert result
    assert all(
        np.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("job", discover_jobs(learning))
def test_single_sale_gives_finite_results(shop, job):
    shop.add(
        customers=[(1,)],
        products=[(1, "tent", 1, 1, 5)],
        stocks=[(1, 1, 3)],
        sales_orders=[(1, 1, 1, 1, "2020-05-05")],
        order_items=[(1, 1, 1, 1, 5)],
        product_updates=[(1, 1, ["list_price"], None, None, 4, 5)],
    )
    result = shop.run(job).collect()
    assert all(
        np.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )


def test_lapse_model_auc_and_calibration_on_held_out_year(spark, sample, past_orders):
    result = learning.customer_lapse_model(spark, sample.folder)
    query = """
        SELECT
            customer_id,
            count(*) FILTER (year(order_date) < 2025) AS past_orders,
            (max(order_date) FILTER (year(order_date) < 2025))::VARCHAR,
            count(*) FILTER (year(order_date) = 2025) = 0
        FROM sales_orders SEMI JOIN customers USING (customer_id)
        GROUP BY ALL HAVING past_orders > 0 ORDER BY ALL
    """
    assert (
        rows(result.drop("lapse_probability"))
        == query_duckdb(sample.folder, query).fetchall()
    )

    result_pdf = result.toPandas()
    lapsed = result_pdf.lapsed
    ranks = result_pdf.lapse_probability.rank()
    area_under_curve = (ranks[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum()
    assert area_under_curve > 0.85
    assert abs(result_pdf.lapse_probability.mean() - lapsed.mean()) < 0.05

    without_holdout = lapse.predict(sample["customers"], past_orders, CUTOFF)
    assert rows(without_holdout.drop("lapsed")) == rows(result.drop("lapsed"))


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, sample, past_orders):
    result = learning.demand_forecast(spark, sample.folder)
    query = """
        SELECT (o.store_id, category_id, date_trunc('month', order_date)::DATE), sum(quantity)
        FROM order_items JOIN sales_orders o USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 AND o.store_id + category_id + year(order_date) IS NOT NULL
        GROUP BY ALL
    """
    units_sold = Counter(dict(query_duckdb(sample.folder, query).fetchall()))
    series_keys = {
        (store, category) for store, category, month in units_sold if month < CUTOFF
    }
    forecasts = result.collect()
    assert sorted(row[:3] for row in forecasts) == [
        (*key, date(2025, month, 1))
        for key in sorted(series_keys)
        for month in range(1, 13)
    ]
    squared_errors = Counter()
    for store, category, month, actual, predicted in forecasts:
        assert actual == units_sold[store, category, month] and predicted >= 0
        squared_errors["model"] += (predicted - actual) ** 2
        squared_errors["zero"] += actual**2
        squared_errors["last year"] += (
            units_sold[store, category, month.replace(year=2024)] - actual
        ) ** 2
    assert squared_errors["model"] < 0.7 * min(
        squared_errors["zero"], squared_errors["last year"]
    )

    without_holdout = forecast.forecast_monthly_demand(
        past_orders, sample["order_items"], sample["products"], 2025
    )
    assert rows(without_holdout.drop("actual_units")) == rows(
        result.drop("actual_units")
    )


def test_forecast_is_robust_to_one_off_bulk_order(shop):
    months = [
        f"{year}-{month:02}-15" for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    shop.add(
        products=[(1, "tent", 1, 1)],
        sales_orders=[(i, 1, 1, 1, day) for i, day in enumerate(months)],
        order_items=[(i, 1, 1, 100) for i in range(len(months))]
        + [(4, 1, 1, 1_000_000)],
    )
    forecasts = [
        units for (units,) in rows(shop.run("demand_forecast"), "forecast_units")
    ]
    assert 75 < min(forecasts) and max(forecasts) < 300


def test_forecast_captures_seasonal_december_peak(shop):
    months = [
        f"{year}-{month:02}-15" for year in (2023, 2024) for month in range(1, 13)
    ]
    shop.add(
        products=[(1, "sledge", 1, 1)],
        sales_orders=[(i, 1, 1, 1, day) for i, day in enumerate(months)],
        order_items=[
            (i, 1, 1, 1000 if i % 12 == 11 else 2) for i in range(len(months))
        ],
    )
    *other_months, december = rows(
        shop.run("demand_forecast"), "month_start", "forecast_units"
    )
    assert december[1] == pytest.approx(1000, rel=0.02)
    assert all(units == pytest.approx(2, abs=0.5) for _, units in other_months)


def test_forecast_rises_with_growth_and_infers_no_growth_from_partial_year(new_shop):
    def forecast_annual_total(monthly_units_2023: int, first_month: int = 1) -> float:
        sales = [
            (f"2023-{month:02}-15", monthly_units_2023)
            for month in range(first_month, 13)
        ]
        sales += [(f"2024-{month:02}-15", 100) for month in range(1, 13)]
        shop = new_shop().add(
            products=[(1, "tent", 1, 1)],
            sales_orders=[(i, 1, 1, 1, day) for i, (day, _) in enumerate(sales)],
            order_items=[(i, 1, 1, units) for i, (_, units) in enumerate(sales)],
        )
        return shop.run("demand_forecast").agg(F.sum("forecast_units")).first()[0]

    assert 1200 < forecast_annual_total(60) < forecast_annual_total(40) < 3000
    assert forecast_annual_total(100, first_month=10) == pytest.approx(1200)


def test_segments_are_compact_and_numbered_by_spend(spark, sample):
    result = learning.customer_segments(spark, sample.folder)
    query = """
        SELECT
            customer_id,
            DATE '2026-01-01' - max(order_date),
            count(DISTINCT order_id),
            sum(quantity * unit_price)::VARCHAR
        FROM order_items JOIN sales_orders USING (order_id) SEMI JOIN customers USING (customer_id)
        WHERE quantity * unit_price IS NOT NULL AND year(order_date) < 2026
        GROUP BY ALL ORDER BY ALL
    """
    assert rows(result.drop("segment")) == query_duckdb(sample.folder, query).fetchall()

    result_pdf = result.toPandas()
    spend = result_pdf.total_spent.astype(float)
    segment = result_pdf.segment.to_numpy() - 1
    points = np.c_[
        result_pdf.recency_days,
        np.log(result_pdf.order_count),
        np.log1p(spend.clip(lower=0)),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[segment == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() > 0.98
    assert distances[np.arange(len(points)), segment].sum() < 0.4 * (points**2).sum()
    assert spend.groupby(segment).mean().is_monotonic_increasing


def load_purchases(data_dir: str) -> tuple[dict[int, set], set[tuple]]:
    query = """
        SELECT DISTINCT customer_id, product_id, year(order_date)
        FROM order_items JOIN sales_orders USING (order_id)
        SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id)
        WHERE quantity > 0 AND year(order_date) <= 2025
    """
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, year in query_duckdb(data_dir, query).fetchall():
        if year < 2025:
            past_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    return past_purchases, holdout_purchases


def assert_full_lists_of_new_products(
    recommended: list, past_purchases: dict, holdout_purchases: set
):
    candidates = set().union(*past_purchases.values())
    positions_by_customer = defaultdict(dict)
    for customer, position, product, bought_later in recommended:
        assert product in candidates and product not in past_purchases[customer]
        assert bought_later == ((customer, product) in holdout_purchases)
        positions_by_customer[customer][product] = position
    for customer, products in past_purchases.items():
        expected_count = min(10, len(candidates) - len(products))
        assert sorted(positions_by_customer[customer].values()) == list(
            range(1, expected_count + 1)
        )


def test_recommendations_beat_best_seller_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    recommended = learning.product_recommendations(spark, data_dir).collect()
    past_purchases, holdout_purchases = load_purchases(data_dir)
    assert_full_lists_of_new_products(recommended, past_purchases, holdout_purchases)

    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        (customer, product) in holdout_purchases
        for customer, products in past_purchases.items()
        for product in islice((p for p in best_sellers if p not in products), 10)
    )
    assert sum(row.bought_later for row in recommended) > 1.03 * baseline_hits


def test_recommends_remaining_products_when_few_candidates_are_left(shop, monkeypatch):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 4)
    purchases = {1: range(40), 2: range(37), 3: range(25), 4: [39]}
    shop.add(
        customers=[(customer,) for customer in purchases],
        products=[(p, "", 1, [1, 2, None][p % 3]) for p in range(45)],
        sales_orders=[
            (customer, customer, 1, 1, "2024-12-31") for customer in purchases
        ],
        order_items=[
            (customer, p, 1, 1)
            for customer, basket in purchases.items()
            for p in basket
        ],
    )
    recommended = shop.run("product_recommendations").collect()
    assert_full_lists_of_new_products(recommended, *load_purchases(shop.data_dir))


def test_recommendations_include_third_ranked_category(shop):
    target_basket = [
        category * 100 + p for category in (1, 2, 3) for p in range(12 - category)
    ]
    other_purchases = {
        customer: [900 + p for p in range(20)] for customer in range(2, 12)
    }
    other_purchases |= {customer: [199, 299, 399] for customer in range(12, 20)}
    purchases = {1: target_basket, **other_purchases}
    shop.add(
        customers=[(customer,) for customer in purchases],
        products=[(p, "", 1, p // 100) for p in set().union(*purchases.values())],
        sales_orders=[
            (customer, customer, 1, 1, "2024-12-31") for customer in purchases
        ],
        order_items=[
            (customer, p, 1, 1)
            for customer, basket in purchases.items()
            for p in basket
        ],
    )
    recommended = shop.run("product_recommendations", count=3).where("customer_id = 1")
    assert rows(recommended, "product_id") == [(199,), (299,), (399,)]


def test_recommendations_do_not_leak_future_data(spark, sample, past_orders):
    result = learning.product_recommendations(spark, sample.folder)
    without_holdout = recommendations.recommend(
        sample["customers"],
        past_orders,
        sample["order_items"],
        sample["products"],
        CUTOFF,
    )
    assert rows(without_holdout.drop("bought_later")) == rows(
        result.drop("bought_later")
    )


def test_predicts_categories_of_held_out_products(spark, sample):
    result = learning.product_category_from_name(spark, sample.folder)
    held_out = result.dropna().toPandas()
    assert len(held_out) > 200
    assert (held_out.category_id == held_out.predicted_category_id).mean() > 0.8

    masked_category = when(col("product_id") % 5 != 0, col("category_id"))
    without_holdout = categories.suggest_categories(
        sample["products"].withColumn("category_id", masked_category)
    )
    assert rows(without_holdout.drop("category_id")) == rows(result.drop("category_id"))


def test_category_prediction_ignores_case_and_falls_back_to_majority_class(shop):
    training = [
        (1, "Straße tent", 1, 7),
        (2, "red kayak", 1, 8),
        (3, "blue kayak", 1, 8),
    ]
    shop.add(
        products=[*training, (4, "STRASSE"), (5, "TENT", 1, 8), (6, None), (7, "???")]
    )
    shop.add(products=[(8, "STRAẞE")])
    predicted = rows(shop.run("product_category_from_name"))
    assert predicted == [
        (4, None, 7),
        (5, 8, 7),
        (6, None, 8),
        (7, None, 8),
        (8, None, 7),
    ]


def test_learned_reorder_levels_cover_held_out_demand(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    today = date(2025, 9, 1)
    levels = learning.reorder_level_tuning(spark, data_dir, today=today).toPandas()
    query = f"""
        SELECT l.store_id, product_id, order_date - DATE '{today}' AS day, quantity AS units
        FROM order_items l JOIN sales_orders USING (order_id)
        WHERE quantity > 0 AND day >= 0
    """
    join_keys = ["store_id", "product_id"]
    sales = (
        query_duckdb(data_dir, query)
        .df()
        .merge(levels, on=join_keys)
        .query("day < cover_days")
    )
    demand = levels.join(
        sales.groupby(join_keys).units.sum(), on=join_keys
    ).units.fillna(0)

    assert len(levels) == InputTables(spark, data_dir)["stocks"].count()
    assert (demand <= levels.reorder_level).mean() > 0.95
    # Compared with a fixed reorder level of 5, expect a smaller shortfall with less stock held.
    assert (demand - levels.reorder_level).clip(lower=0).sum() < (demand - 5).clip(
        lower=0
    ).sum()
    assert levels.reorder_level.mean() < 5


def test_reorder_levels_reflect_demand_price_and_deliveries(shop):
    fast_moving, expensive, often_restocked, slow_moving, unsold = range(5)
    shop.add(
        products=[(p, "", 1, 1, 900 if p == expensive else 2) for p in range(5)],
        stocks=[(1, p, 3) for p in range(5)],
        sales_orders=[(1, 1, 1, 1, "2025-06-01"), (2, 1, 1, 1, "2026-01-01")],
        order_items=[(1, p, 1, 2) for p in (fast_moving, expensive, often_restocked)]
        * 200
        + [(1, slow_moving, 1, 1), (2, unsold, 1, 50)],
        restock_requests=[
            (d, 1, often_restocked, 5, f"2026-01-{d} 08:00") for d in range(10, 20)
        ],
    )
    tuned = {row.product_id: row for row in shop.run("reorder_level_tuning").collect()}
    levels = [
        tuned[p].reorder_level
        for p in (fast_moving, often_restocked, slow_moving, unsold)
    ]
    assert levels == sorted(set(levels), reverse=True) and levels[-1] == 0
    assert (
        tuned[fast_moving].reorder_amount
        > tuned[expensive].reorder_amount
        > tuned[unsold].reorder_amount
    )
    assert [tuned[p].reorder_now for p in (fast_moving, slow_moving, unsold)] == [
        True,
        False,
        False,
    ]


def test_demand_downweights_old_sales_without_underestimating_new_products(shop):
    old_id, new_id = 1, 2
    days = [f"{year}-12-{day:02}" for year in (2023, 2025) for day in range(2, 32)]
    shop.add(
        products=[(old_id, "", 1, 1, 5), (new_id, "", 1, 1, 5)],
        stocks=[(1, old_id, 0), (1, new_id, 0)],
        sales_orders=[(i, 1, 1, 1, day) for i, day in enumerate(days)],
        order_items=[(i, old_id if i < 30 else new_id, 1, 1) for i in range(60)] * 10,
    )
    tuned = {row.product_id: row for row in shop.run("reorder_level_tuning").collect()}
    assert 0.1 < tuned[old_id].daily_demand < 300 / 730 and tuned[old_id].reorder_now
    assert tuned[new_id].daily_demand == pytest.approx(10, rel=0.1)
    high_cost_result = shop.run("reorder_level_tuning", cost_per_order=20.0).where(
        f"product_id = {new_id}"
    )
    assert high_cost_result.first().reorder_amount == pytest.approx(
        2 * tuned[new_id].reorder_amount, abs=1
    )


def test_user_baseline_adapts_gradually_to_repeated_changes(shop):
    changes = [(f"clerk{i % 9}", 101 + i % 3) for i in range(600)]
    changes += [
        (f"did{count:02}", 50) for count in (1, 5, 29, 30) for _ in range(count)
    ]
    shop.add(
        products=[(1, "tent", 1, 1, 100)],
        product_updates=[
            (i, 1, ["list_price"], None, None, 100, price, None, user)
            for i, (user, price) in enumerate(changes)
        ],
    )
    price_cuts = shop.run("price_change_anomalies").where("new_price = 50")
    per_user = rows(price_cuts.select("changed_by", "score", "suspicious").distinct())
    _, scores, flags = zip(*per_user, strict=True)
    assert flags == (True, True, False, False)
    assert scores[2] == pytest.approx(scores[3], rel=0.05)


def test_price_after_null_is_compared_with_last_valid_price(shop):
    changes = [
        (1, 100, 101),
        (1, 101, None),
        (1, None, 0),
        (1, 0, 10_000),
        (1, 100, None),
    ]
    changes += [(1, None, 101), (2, None, 10_000), *[(3, 100, 101)] * 20]
    shop.add(
        products=[(1, "", 1, 1, 10_000), (2, "", 1, 1, 100), (3, "", 1, 1, 101)],
        product_updates=[
            (i, product, ["list_price"], None, None, old, new)
            for i, (product, old, new) in enumerate(changes)
        ],
    )
    anomalies = shop.run("price_change_anomalies").where("reason LIKE 'unusual%'")
    assert rows(anomalies, "update_id", "reason") == [
        (3, "unusual rise"),
        (6, "unusual rise"),
    ]


def test_flags_decimal_point_errors_with_few_false_positives(spark, sample):
    scored = learning.price_change_anomalies(spark, sample.folder).toPandas()
    priced = scored[(scored.old_price > 0) & (scored.new_price > 0)]
    is_decimal_error = np.log(
        (priced.new_price / priced.old_price).astype(float)
    ).abs() > np.log(20)
    assert scored.update_id.is_unique and is_decimal_error.any()
    assert priced.suspicious[is_decimal_error].all()
    assert priced.suspicious[~is_decimal_error].mean() < 0.005


def test_anomaly_baseline_is_per_user(shop):
    baseline_changes = [("clearance", 40 + i % 20) for i in range(40)]
    baseline_changes += [("careful", 101 + i % 3) for i in range(40)]
    cases = [("clearance", 50)] + [("careful", price) for price in (50, None, 0, 100)]
    shop.add(
        products=[(1, "tent", 1, 1, 100)],
        product_updates=[
            (i, 1, ["list_price"], None, None, 100, price, None, user)
            for i, (user, price) in enumerate(cases + baseline_changes)
        ],
    )
    assert rows(shop.run("price_change_anomalies"), "update_id", "reason")[:5] == [
        (0, None),
        (1, "unusual cut"),
        (2, "price blanked"),
        (3, "price not positive"),
        (4, None),
    ]
