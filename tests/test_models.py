"""Test models against holdout baselines, injected patterns and edge-case rows."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from tests.builders import DAY_MS, MONDAY_EPOCH_MS, arrival, to_multiset, frame, line
from tests.comparison import run_sql, fetch_sql_rows
from tillstream.models import (
    cashiers,
    demand,
    lapse,
    recommendations,
    segments,
    themes,
    treatment,
)
from tillstream.models.item_vectors import similar_items
from tillstream.registry import named_queries, sql_statement
from tillstream.sources.invoices import read_current_invoices
from tillstream.sources.tables import read_table

CURRENT_INVOICES_SQL = sql_statement("current_invoices")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() / positives - (positives + 1) / 2
    ) / negatives


@pytest.mark.parametrize(
    ("name", "key", "measure", "lowest", "highest"),
    [
        ("survey_treatment_model", ["response_id"], "probability", 0, 1),
        ("card_lapse_model", ["customer_card_no"], "probability", 0, 1),
        ("customer_segments", ["customer_card_no"], "segment", 0, 4),
        ("store_demand_forecast", ["store_id", "sale_day"], "forecast", 0, 520),
        ("item_recommendations", ["customer_card_no", "item_code"], "score", -100, 100),
        ("similar_items", ["item_code", "similar_item"], "similarity", -1.0001, 1.0001),
        ("text_theme_model", ["line_id"], "weight", 0, 1),
        ("cashier_anomaly_scores", cashiers.CASHIER_DAY_KEY, "anomaly_score", 0, 1_000),
    ],
)
def test_models_return_one_valid_value_per_key_on_edge_cases(
    spark, awkward_dir, name, key, measure, lowest, highest
):
    result_df = named_queries()[name](spark, awkward_dir)
    row_count, key_count, valid_count = result_df.agg(
        F.count("*"),
        count_distinct(*key),
        count_if(col(measure).between(lowest, highest)),
    ).first()
    assert 0 < row_count == key_count == valid_count


def test_treatment_model_learns_injected_rule_and_scores_unseen_categories(spark):
    def make_response(
        response_id: int, history: str | None, answer: str | None
    ) -> dict:
        return {
            "response_id": response_id,
            "family_history": history,
            "treatment": answer,
        }

    train_rows = [
        make_response(n, *[("Yes", "Yes"), ("No", "No"), ("No", "NA")][n % 3])
        for n in range(90)
    ]
    model = treatment.train_treatment_model(
        frame(spark, "survey_responses", train_rows * 2)
    )
    test_rows = [
        make_response(n, history, None)
        for n, history in enumerate(["No", None, "new", "Yes"])
    ]
    scored_df = treatment.score_responses(
        model, frame(spark, "survey_responses", test_rows)
    )
    p_no, p_missing, p_unseen, p_yes = (
        row.probability for row in sorted(scored_df.collect())
    )
    assert p_no < 0.2 < p_missing == p_unseen < 0.8 < p_yes


def test_forecast_is_exact_for_constant_weekly_seasonality(spark):
    weekday_counts = [3, 0, 1, 1, 2, 5, 0]
    timestamps = [
        MONDAY_EPOCH_MS + day * DAY_MS
        for day in range(21)
        for _ in range(weekday_counts[day % 7])
    ]
    rows = [arrival(i, created_time=ts) for i, ts in enumerate([*timestamps, 0, None])]
    forecast_df = demand.forecast_demand(
        frame(spark, "invoices", rows), date(2025, 1, 22), 9, 2
    )
    expected = [weekday_counts[day % 7] for day in range(2, 11)]
    assert [row.forecast for row in sorted(forecast_df.collect())] == pytest.approx(
        expected
    )


def test_treatment_model_auc_is_comparable_to_best_single_feature(
    spark, data_dir, output
):
    scored = treatment.survey_treatment_model(
        spark, data_dir, model_path=output
    ).toPandas()
    responses = run_sql(
        data_dir,
        """SELECT DISTINCT response_id, coalesce(work_interfere, '?') AS answer,
            CASE treatment WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS truth,
            submitted_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' AS is_earlier
        FROM survey_responses WHERE submitted_at IS NOT NULL""",
    ).to_pandas()
    train = responses[responses.is_earlier]
    holdout = responses[~responses.is_earlier]
    assert sorted(scored.response_id) == sorted(holdout.response_id)
    assert scored.probability.between(0, 1).all()

    labelled = holdout.merge(scored).dropna(subset="truth")
    assert (labelled.label == labelled.truth).all()
    baseline_scores = labelled.answer.map(train.groupby("answer").truth.mean()).fillna(
        0.5
    )
    model_auc = area_under_curve(labelled.truth, labelled.probability)
    assert model_auc >= area_under_curve(labelled.truth, baseline_scores) - 0.02

    unlabelled_df = read_table(spark, data_dir, "survey_responses").withColumn(
        "treatment", lit("?")
    )
    rescored = treatment.score_responses(
        PipelineModel.load(output), unlabelled_df
    ).toPandas()
    merged = scored.merge(rescored, on="response_id")
    assert np.allclose(merged.probability_x, merged.probability_y)


def test_lapse_model_auc_is_comparable_to_idle_days_baseline(spark, data_dir, output):
    scored = lapse.card_lapse_model(spark, data_dir, model_path=output).toPandas()
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT customer_card_no, -max(day) FILTER (day < 0), NOT bool_or(day BETWEEN 0 AND 27)
        FROM (SELECT *, sale_day - DATE '2025-03-03' AS day FROM ({CURRENT_INVOICES_SQL}))
        WHERE customer_card_no IS NOT NULL GROUP BY 1 HAVING min(day) < 0""",
    )
    assert sorted(scored.iloc[:, :3].itertuples(index=False)) == sorted(expected)
    assert scored.probability.between(0, 1).all()
    model_auc = area_under_curve(scored.lapsed, scored.probability)
    assert model_auc >= area_under_curve(scored.lapsed, scored.idle_days) - 0.03

    cutoff = date(2025, 3, 3)
    visits_df = lapse.card_visits(read_current_invoices(spark, data_dir))
    pre_cutoff_model = lapse.train_lapse_model(
        visits_df.where(col("sale_day") < cutoff), cutoff
    )
    saved_model = PipelineModel.load(output)
    assert np.allclose(
        pre_cutoff_model.stages[-1].coefficients, saved_model.stages[-1].coefficients
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_dir, output
):
    cards = segments.customer_segments(spark, data_dir, model_path=output).toPandas()
    expected = run_sql(
        data_dir,
        f"""SELECT count(*), coalesce(sum(total_amount), 0),
            avg(coalesce(len(invoice_line_items), 0))
        FROM ({CURRENT_INVOICES_SQL}) WHERE customer_card_no IS NOT NULL
        GROUP BY customer_card_no ORDER BY customer_card_no""",
    ).to_pandas()
    cards = cards.sort_values("customer_card_no")
    profiles = cards[["invoices", "spend", "mean_lines"]]
    assert np.allclose(profiles, expected)

    features = np.log1p(profiles.clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(cards.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert distances[np.arange(len(cards)), cards.segment].sum() <= 0.4 * features.size

    predictions_df = PipelineModel.load(output).transform(
        spark.createDataFrame(profiles)
    )
    assert [row.segment for row in predictions_df.select("segment").collect()] == list(
        cards.segment
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    rows = demand.store_demand_forecast(spark, data_dir).collect()
    count_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT store_id, sale_day - DATE '2025-03-17', count(*) FROM ({CURRENT_INVOICES_SQL})
        WHERE store_id IS NOT NULL AND sale_day IS NOT NULL GROUP BY ALL""",
    )
    daily_counts = Counter({(store, day): count for store, day, count in count_rows})
    stores = {store for store, day in daily_counts if -70 <= day < 0}
    assert sorted(
        (r[0], (r[1] - date(2025, 3, 17)).days, r[2], r[3]) for r in rows
    ) == sorted(
        (store, day, daily_counts[store, day], daily_counts[store, day % 7 - 7])
        for store in stores
        for day in range(14)
    )
    assert all(row.forecast >= 0 for row in rows)
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error < sum((row.baseline - row.actual) ** 2 for row in rows)

    history_df = read_current_invoices(spark, data_dir).where(
        col("created_time") < MONDAY_EPOCH_MS + 70 * DAY_MS
    )
    history_only_forecast = demand.forecast_demand(
        history_df, date(2025, 3, 17)
    ).collect()
    assert {r[:2]: r.forecast for r in history_only_forecast} == pytest.approx(
        {r[:2]: r.forecast for r in rows}
    )


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, data_dir
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for card, item, is_train in fetch_sql_rows(
        data_dir,
        f"""SELECT customer_card_no, item_code, sale_day < DATE '2025-03-17'
        FROM ({sql_statement("current_line_items")})
        WHERE item_qty > 0 AND item_code || customer_card_no || sale_day IS NOT NULL""",
    ):
        (train_items if is_train else holdout_items)[card].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recs_by_card = defaultdict(list)
    for row in sorted(recommendations.item_recommendations(spark, data_dir).collect()):
        recs_by_card[row.customer_card_no].append(row)
    assert set(recs_by_card) == set(train_items)

    hits = baseline_hits = 0
    for card, rows in recs_by_card.items():
        candidates = [item for item in popular_items if item not in train_items[card]]
        items = {row.item_code for row in rows}
        assert [row.item_rank for row in rows] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(items) == len(rows) and items <= set(candidates)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += len(items & holdout_items[card])
        baseline_hits += len(set(candidates[:10]) & holdout_items[card])
    assert hits > baseline_hits


def test_recommendations_include_isolated_items_and_stop_when_candidates_are_exhausted(
    spark,
):
    baskets = [("all", ["a", "b"]), ("all", ["c"]), ("one", ["a"]), ("lone", ["c"])]
    purchases_df = spark.createDataFrame(
        baskets, "customer_card_no string, items array<string>"
    )
    actual = sorted(recommendations.recommend(purchases_df).collect())
    assert [row[:3] for row in actual[:2]] == [("lone", 1, "a"), ("lone", 2, "b")]
    assert sorted((row[0], row.item_code) for row in actual[2:]) == [
        ("one", "b"),
        ("one", "c"),
    ]


def test_similar_items_share_category_not_used_in_training(spark, data_dir):
    neighbours = similar_items(spark, data_dir).toPandas()
    assert (neighbours.item_code != neighbours.similar_item).all()
    assert neighbours.similarity.between(-1.0001, 1.0001).all()
    assert set(
        neighbours.groupby("item_code").item_rank.agg(lambda r: tuple(sorted(r)))
    ) == {(1, 2, 3, 4, 5)}
    labelled = neighbours.dropna()
    chance_match_rate = (labelled.category.value_counts(normalize=True) ** 2).sum()
    assert (
        labelled.category == labelled.similar_category
    ).mean() > 5 * chance_match_rate


def test_theme_model_recovers_large_vocabularies(spark):
    generator = random.Random(1)

    def make_text(theme: int) -> str:
        ranks = (int(3_000 * generator.random() ** 3) for _ in range(8))
        return " ".join(["The", *(f"w{theme}x{rank}," for rank in ranks)])

    texts = [make_text(i % 4) for i in range(8_000)] + ["", "?!", None]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line_id long, line_text string"
    )
    model = themes.train_themes(lines_df, themes=4)
    rows = sorted(themes.assign_themes(model, lines_df).collect())

    assert len(model.slots) > 9_000 and len(rows) == len(texts)
    assert model.counts.sum() == pytest.approx(
        sum(len(set(t.split())) for t in texts[:-3]), abs=9
    )
    assert [row[1:] for row in rows[-3:]] == [(None, 0, None)] * 3
    is_correct = [
        row.theme_words.count(f"w{row.line_id % 4}x") == 5 for row in rows[:-3]
    ]
    assert np.mean(is_correct) > 0.99


def test_themes_are_fitted_in_blocks_and_collected_only_once(spark, monkeypatch):
    generator = random.Random(2)
    texts = [
        " ".join(f"w{i % 2}x{generator.randrange(500)}" for _ in range(6 + i % 2))
        for i in range(1_000)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line_id long, line_text string"
    )
    collected = []
    original_to_arrow = type(lines_df).toArrow

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(lines_df), "toArrow", to_arrow_spy)
    model = themes.train_themes(lines_df, themes=2)
    assert sum(table.nbytes for table in collected) < 2 * model.counts.nbytes

    monkeypatch.setattr(themes, "_BLOCK_BYTES", 4_000)
    monkeypatch.setattr(themes, "release_shuffles", lambda spark: None)
    multi_block_model = themes.train_themes(lines_df, themes=2)
    assert multi_block_model.slots.tolist() == model.slots.tolist()
    assert multi_block_model.counts == pytest.approx(model.counts)


def test_theme_assignments_cover_all_lines_and_match_saved_model(
    spark, data_dir, output
):
    assigned_df = themes.text_theme_model(spark, data_dir, model_path=output)
    lines_df = read_table(spark, data_dir, "text_lines")
    assert to_multiset(assigned_df, "line_id") == to_multiset(lines_df, "line_id")
    no_tokens_df = lines_df.where(~col("line_text").rlike(r"[\p{L}\p{M}\p{N}]"))
    assert to_multiset(assigned_df.where("theme IS NULL"), "line_id") == to_multiset(
        no_tokens_df, "line_id"
    )
    assert len(to_multiset(assigned_df.dropna(), "theme")) == 12
    assert to_multiset(
        themes.assign_themes(themes.ThemeModel.load(spark, output), lines_df)
    ) == to_multiset(assigned_df)


def test_forum_keywords_are_theme_specific(spark, data_dir):
    keywords = themes.forum_theme_keywords(spark, data_dir).toPandas()
    assert len(keywords) == 10 * 20
    assert keywords.groupby("theme").share.median().min() > 0.6


def test_injected_cashier_anomalies_rank_first(spark):
    anomalies = {
        "refunds": {"total_amount": -10.0},
        "voids": {"total_amount": 0.0, "invoice_line_items": []},
        "price_overrides": {"invoice_line_items": [line("tea", 4.0)]},
        "card_repeats": {"customer_card_no": "own"},
    }
    invoices = []
    for cashier in [*anomalies, *(f"honest{i}" for i in range(12))]:
        for sale in range(40):
            day = sale // 10
            defaults = {
                "cashier_id": cashier,
                "created_time": MONDAY_EPOCH_MS + day * DAY_MS,
                "customer_card_no": f"{cashier}-{sale}" if sale % 3 else None,
                "invoice_line_items": [line("tea", 8.0 if day == 1 else 10.0), None],
            }
            overrides = anomalies.get(cashier, {}) if sale < 6 else {}
            invoices.append(arrival(len(invoices), **defaults | overrides))
    catalog_df = frame(
        spark, "item_catalog", [{"item_code": "tea", "list_price": 10.0}]
    )

    daily_df = cashiers.aggregate_cashier_days(
        frame(spark, "invoices", invoices), catalog_df
    )
    ranked = (
        cashiers.score_days(daily_df, cashiers.compute_baseline_rates(daily_df))
        .sort("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 65))
    assert {(row.cashier_id, row.main_signal) for row in ranked[:4]} == set(
        zip(anomalies, anomalies)
    )
    assert {row.anomaly_score for row in ranked[4:]} == {0}
    watchlist_df = cashiers.build_watchlist(spark.createDataFrame(ranked))
    assert to_multiset(
        watchlist_df, "cashier_id", "flagged_days", "signals"
    ) == to_multiset([(a, 1, a) for a in anomalies])


def test_watchlist_flags_small_fraction_of_outlet_cashier_days(spark, data_dir):
    watchlist = cashiers.outlet_cashier_watchlist(spark, data_dir).toPandas()
    cashier_day_key = "store_id, cashier_id, created_time // 86400000"
    ((total_days,),) = fetch_sql_rows(
        data_dir, f"SELECT count(DISTINCT ({cashier_day_key})) FROM outlet_invoices"
    )
    assert 0 < watchlist.flagged_days.sum() < total_days / 10
