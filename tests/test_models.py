"""Tests that the models outperform baselines on held-out data, avoid data leakage, and handle edge cases."""

import random
from collections import Counter, defaultdict
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from orderwake.models.cancellation import cancellation_risk
from orderwake.models.demand import forecast_demand
from orderwake.models.recommendations import recommend_products
from orderwake.models.repeat_purchase import predict_repeat_purchase
from orderwake.models.segments import MEASURES, segment_users
from orderwake.models.unusual_orders import rank_unusual_orders
from orderwake.queries import predictions
from orderwake.queries.predictions import FORECAST_START, QUARTER_END, QUARTER_START
from orderwake.schemas import FACT, STORED_ORDER
from orderwake.sources.dataset import read_table
from tests.builders import at, make_df, item
from tests.compare import assert_same_rows, connect_duckdb
from tests.shuffles import recorded_shuffles


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def get_purchases_by_user(data_dir: str, comparison: str) -> dict[int, set[int]]:
    purchases = connect_duckdb(data_dir).sql(f"""
        SELECT user_id, list(product_id) FROM landed_facts
        WHERE created_at {comparison} '{QUARTER_START}' AND user_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL""")
    return {user: set(products) for user, products in purchases.fetchall()}


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    train = get_purchases_by_user(data_dir, "<")
    catalog = set().union(*train.values())
    result = (
        predictions.product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    recommendations = dict(list(result.groupby("user_id")))
    assert set(recommendations) == {
        user for user, purchased in train.items() if purchased != catalog
    }
    for user, rows in recommendations.items():
        assert list(rows.position) == list(
            range(1, min(10, len(catalog) - len(train[user])) + 1)
        )
        assert (
            rows.product_id.is_unique
            and set(rows.product_id) <= catalog
            and train[user].isdisjoint(rows.product_id)
        )
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()
    return {user: list(rows.product_id) for user, rows in recommendations.items()}


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    train = get_purchases_by_user(data_dir, "<")
    holdout = get_purchases_by_user(data_dir, ">=")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: list(islice((p for p in best_sellers if p not in seen), 10))
        for user, seen in train.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            len(holdout.get(user, set()).intersection(products))
            for user, products in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, data_dir)
    ) >= 1.2 * count_hits(baseline)


def test_recommendations_with_few_candidate_products(spark, hostile_data):
    assert get_validated_recommendations(spark, hostile_data)


def test_buyer_of_single_rare_product_gets_personalized_recommendations(spark):
    purchases = [(user, product) for user in range(5) for product in range(200)] + [
        (10, 900),
        (10, 901),
        (11, 900),
    ]
    facts = make_df(
        spark,
        FACT,
        [
            {"user_id": u, "product_id": p, "created_at": at(days=-200)}
            for u, p in purchases
        ],
    )
    recommendations = (
        recommend_products(facts, QUARTER_START)
        .where("user_id = 11")
        .orderBy("position")
        .collect()
    )
    assert [row.product_id for row in recommendations] == [901, *range(9)]


def make_purchase_history_df(spark, histories: list[list[int]]):
    lines = [
        {
            "user_id": user,
            "product_id": product,
            "created_at": at(days=-200, seconds=position),
        }
        for user, history in enumerate(histories)
        for position, product in enumerate(history)
    ]
    return make_df(spark, FACT, lines)


def test_cooccurrence_and_scoring_shuffle_one_row_per_purchase(spark, tmp_path):
    rng = random.Random(1)
    facts = make_purchase_history_df(
        spark, [rng.sample(range(1000), 20) for _ in range(200)]
    )
    with recorded_shuffles(spark) as shuffles:
        recommend_products(facts, QUARTER_START).write.parquet(str(tmp_path / "lists"))
    assert max(shuffle.rows for shuffle in shuffles) == facts.count()


def test_scores_match_reference_for_skewed_users_and_products(spark):
    def get_top_k(weights: Counter, k: int) -> list[tuple[int, int]]:
        return sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))[:k]

    rng, scale = random.Random(2), 1_000_000
    histories = [rng.sample(range(700), 600)] + [
        [0, *rng.sample(range(1, 700), 3)] for _ in range(300)
    ]
    cooccurrence, expected = defaultdict(Counter), []
    for history in histories:
        for position, product in enumerate(history):
            for neighbor in history[position + 1 : position + 11]:
                cooccurrence[product][neighbor] += ceil(scale / len(history))
                cooccurrence[neighbor][product] += ceil(scale / len(history))
    for user, history in enumerate(histories):
        scores, seen = Counter(), set(history)
        for neighbors in (
            dict(get_top_k(cooccurrence[product], 30)) for product in history
        ):
            total = sum(neighbors.values()) + scale
            scores.update(
                {
                    p: ceil(weight / total * scale)
                    for p, weight in neighbors.items()
                    if p not in seen
                }
            )
        expected += [
            (user, rank, p, 1 + score / scale)
            for rank, (p, score) in enumerate(get_top_k(scores, 10), 1)
        ]
    assert (
        sorted(
            recommend_products(
                make_purchase_history_df(spark, histories), QUARTER_START
            ).collect()
        )
        == expected
    )


def test_segments_form_compact_clusters(spark, data_dir):
    users = (
        predictions.user_segments(spark, data_dir)
        .toPandas()
        .sort_values(["total_amount", "user_id"])
    )
    log_features = np.log1p(users[list(MEASURES)].clip(lower=0).to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[labels == label].mean(0)) ** 2).sum(1)
                for label in range(5)
            ],
            1,
        )

    segments = users.segment.to_numpy()
    quintiles = np.arange(len(users)) * 5 // len(users)
    indices = range(len(users))
    assert set(segments) == set(range(5))
    assert (compute_distances(segments).argmin(1) == segments).mean() >= 0.95
    assert (
        compute_distances(segments)[indices, segments].sum()
        <= compute_distances(quintiles)[indices, quintiles].sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_rare_points_form_separate_segments(spark, distinct):
    quantities = [0] * 2000 + list(range(distinct))
    facts = make_df(
        spark,
        FACT,
        [{"user_id": user, "quantity": units} for user, units in enumerate(quantities)],
    )
    segments = segment_users(facts).select("total_items", "segment").distinct()
    assert_same_rows(segments, [(n, n) for n in range(distinct)])


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = predictions.order_cancellation_model(spark, data_dir).toPandas()
    labeled = scored.dropna().astype({"cancelled": bool})
    assert compute_roc_auc(labeled.cancelled, labeled.probability) >= 0.65
    assert abs(labeled.probability.mean() - labeled.cancelled.mean()) <= 0.05


def test_cancellation_risk_has_no_label_leakage(spark, shop_data):
    documents = read_table(spark, shop_data, "order_store")
    before_cutoff = col("created_at") < lit(QUARTER_START)
    masked = documents.withColumns(
        {name: when(before_cutoff, col(name)) for name in ("status", "updated_at")}
    )
    assert_same_rows(
        *[
            cancellation_risk(df, QUARTER_START).drop("cancelled")
            for df in (documents, masked)
        ]
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    users = predictions.repeat_purchase_model(spark, data_dir).toPandas()
    assert compute_roc_auc(users.ordered_again, users.probability) >= 0.72
    assert abs(users.probability.mean() - users.ordered_again.mean()) <= 0.15


def test_forecast_outperforms_naive_last_week_baseline(spark, data_dir):
    forecast = predictions.product_demand_forecast(spark, data_dir).toPandas()
    last_week = connect_duckdb(data_dir).sql(
        f"""
        SELECT product_id, sum(quantity) FROM landed_facts
        WHERE quantity > 0 AND DATE '{FORECAST_START}' - created_at::DATE BETWEEN 1 AND 7 GROUP BY ALL"""
    )
    baseline = forecast.product_id.map(dict(last_week.fetchall())).fillna(0)
    actual = forecast.actual_units
    assert ((forecast.forecast_units - actual) ** 2).sum() < (
        (baseline - actual) ** 2
    ).sum()
    assert 0.5 <= forecast.forecast_units.sum() / forecast.actual_units.sum() <= 2


@pytest.mark.parametrize(
    "cutoff, predict",
    [
        (QUARTER_START, lambda facts: recommend_products(facts, QUARTER_START)),
        (
            QUARTER_START,
            lambda facts: predict_repeat_purchase(
                facts, QUARTER_START, QUARTER_END
            ).drop("ordered_again"),
        ),
        (
            FORECAST_START,
            lambda facts: forecast_demand(facts, FORECAST_START).drop("actual_units"),
        ),
    ],
    ids=["recommendations", "repeat_purchase", "demand"],
)
def test_future_rows_do_not_leak_into_predictions(spark, shop_data, cutoff, predict):
    facts = read_table(spark, shop_data, "landed_facts")
    assert_same_rows(
        predict(facts.where(col("created_at") < lit(cutoff))), predict(facts)
    )


LABEL_SQL_BY_MODEL = {
    "order_cancellation_model": f"""
        SELECT mongodb_id,
            CASE WHEN status IN ('CANCELLED', 'SHIPPED', 'DELIVERED', 'RETURNED') THEN status = 'CANCELLED' END
        FROM order_store WHERE created_at >= '{QUARTER_START}'""",
    "repeat_purchase_model": f"""
        SELECT user_id, bool_or(created_at >= '{QUARTER_START}' AND created_at < '{QUARTER_END}') FROM landed_facts
        WHERE user_id IS NOT NULL GROUP BY ALL HAVING min(created_at) < '{QUARTER_START}'""",
    "product_demand_forecast": f"""
        SELECT product_id, week, coalesce(sum(quantity) FILTER (created_at::DATE - week BETWEEN 0 AND 6), 0)
        FROM (SELECT *, DATE '{FORECAST_START}' + unnest([0, 7, 14, 21]) AS week FROM landed_facts)
        WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY ALL HAVING min(created_at) < '{FORECAST_START}'""",
    "user_segments": """
        SELECT user_id, count(DISTINCT order_id), coalesce(sum(line_total), 0), coalesce(sum(quantity), 0)
        FROM landed_facts WHERE user_id IS NOT NULL GROUP BY ALL""",
}


@pytest.mark.parametrize("name", LABEL_SQL_BY_MODEL)
def test_edge_case_rows_get_correct_labels_and_valid_predictions(
    spark, hostile_data, name
):
    rows = getattr(predictions, name)(spark, hostile_data).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(hostile_data).sql(LABEL_SQL_BY_MODEL[name]).fetchall(),
    )
    assert all(0 <= row[-1] < float("inf") for row in rows)


def test_injected_anomalies_rank_highest(spark):
    def make_order(key: str, amount=20.0, **item_fields) -> dict:
        items = [item(**{"price": 10.0} | item_fields), None]
        return {"mongodb_id": key, "user_id": 1, "amount": amount, "order_items": items}

    normal = [
        make_order(f"usual-{n}", 15.0 + n % 10, quantity=1 + n % 2, price=10.0 + n % 3)
        for n in range(60)
    ]
    anomalies = [
        make_order("slipped", price=1000.0),
        make_order("bulk", quantity=400),
        make_order("lavish", 2000.0),
    ]
    anomalies += [make_order("new and dear", product_id=2, price=1e6)]
    unscored = [
        {"mongodb_id": "blank"},
        make_order("new and usual", product_id=3),
        make_order("nan", float("nan")),
    ]
    ranked = rank_unusual_orders(
        make_df(spark, STORED_ORDER, normal + anomalies + unscored)
    )
    assert_same_rows(
        ranked.select("position", "mongodb_id", "measure", "observed"),
        [
            (1, "new and dear", "price", 1e6),
            (2, "slipped", "price", 1000.0),
            (3, "bulk", "quantity", 400.0),
            (4, "lavish", "amount", 2000.0),
        ],
    )
