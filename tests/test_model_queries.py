"""Model stages on a small table in which zones go by two names, so keys repeat."""

from __future__ import annotations

from vigilmap.operators import features as fx
from vigilmap.plans import models


class RepeatedKeys(models.ModelStages):
    """120 zone-months, each there twice with different distances; one of them
    alone has the category "rare"."""

    @property
    def model_table(self):
        rows = [("a" if i % 3 else "b", f"z{i}", 2020 + i % 3, 1 + i % 12, "winter" if i % 2 else "summer",
                 i + name, 0.1 * i + name, 0.05 * i, "rare" if (i, name) == (7, 1) else "theft",
                 ["low", "medium", "high"][i // 40], i % 5, i % 7, f"name {name}")
                for i in range(120) for name in range(2)]
        return self.spark.createDataFrame(
            rows, "city string, zone_code string, year int, month_number int, season string, crime_count long, "
                  "avg_distance_to_poi_km double, min_distance_to_poi_km double, most_common_category string, "
                  "risk_label string, poi_count_within_500m long, poi_count_within_1km long, zone_name string")


def test_saved_bundle_agrees_after_reloading(spark):
    stages = RepeatedKeys(spark, "")
    bundle, path = models.final_bundle(stages, {"rounds": 1, "depth": 2})
    assert bundle.score(stages.usable).count() == 240
    assert models.final_bundle(stages, {"rounds": 1, "depth": 2})[1] == path


def test_levels_come_from_training_rows(spark):
    stages = RepeatedKeys(spark, "")
    trained = {r[0] for r in stages.train_rows.select("most_common_category").distinct().collect()}
    assert set(stages.encoding.levels["most_common_category"]) == trained
    assert stages.matrix.count() == 240


def test_split_does_not_depend_on_row_order(spark):
    rows = RepeatedKeys(spark, "").model_table
    first, second = (fx.stratified_split(df).filter("is_test").drop("is_test")
                     for df in (rows, rows.orderBy("min_distance_to_poi_km", "crime_count").repartition(5)))
    assert first.exceptAll(second).count() == 0


def test_folds_and_settings_are_scored_side_by_side(spark):
    stages = RepeatedKeys(spark, "")
    scores = models.fold_scores(stages, folds=3, kinds=("logistic",)).collect()
    assert [(r["model"], r["fold"]) for r in scores] == [("logistic", f) for f in range(3)]
    assert all(r["accuracy"] > 0.7 for r in scores)
    settings, means, best = models.grid_search(stages, "logistic", {"c": [1e-6, 1.0]}, folds=2)
    assert settings[best] == {"c": 1.0} and means[1] > means[0]


def test_stacking_and_explanation_with_small_models(spark, monkeypatch):
    monkeypatch.setattr(models, "ModelStages", RepeatedKeys)
    monkeypatch.setattr(models.mx, "DEFAULT_PARAMS", {
        "logistic": {"c": 1.0}, "forest": {"trees": 2},
        "boosted": {"rounds": 1, "depth": 2, "learning_rate": 0.2}})
    stacked = models.stacked_ensemble(spark, "", folds=2).collect()
    assert [r["model"] for r in stacked] == ["logistic", "forest", "boosted", "stacked"]
    assert {r["test_rows"] for r in stacked} == {48}
    ranked = models.explain_predictions(spark, "", n=20, top=3).collect()
    assert sorted((r["label"], r["rank"]) for r in ranked) == [(c, i) for c in fx.LABELS for i in (1, 2, 3)]
    rows = models.explain_predictions_rows(spark, "").toPandas()
    by_row = rows.groupby(["city", "zone_code", "zone_name", "year", "month_number", "label"])
    assert len(by_row) == 48 * 3 and rows.groupby("label").base_value.nunique().max() == 1
    gap = by_row.contribution.sum() + by_row.base_value.first() - by_row.margin.first()
    assert gap.abs().max() < 1e-6


def test_years_and_cities_are_tested_apart(spark, monkeypatch):
    monkeypatch.setattr(models, "ModelStages", RepeatedKeys)
    monkeypatch.setattr(models.mx, "DEFAULT_PARAMS", {"boosted": {"rounds": 3, "depth": 3, "learning_rate": 0.2}})
    years = {r["test_year"]: r for r in models.future_year_test(spark, "").collect()}
    assert {y: (r["train_rows"], r["test_rows"]) for y, r in years.items()} == {2021: (80, 80), 2022: (160, 80)}
    cities = {r["city"]: r for r in models.city_specific_models(spark, "").collect()}
    rows = RepeatedKeys(spark, "").model_table.groupBy("city").count().collect()
    assert {c: r["train_rows"] + r["test_rows"] for c, r in cities.items()} == {r["city"]: r["count"] for r in rows}
    assert sum(r["test_rows"] for r in cities.values()) == 48
    assert all(0 <= r[a] <= 1 for r in cities.values() for a in ("shared_accuracy", "own_accuracy", "majority_share"))


def test_a_search_tests_its_winner(spark, monkeypatch):
    monkeypatch.setattr(models, "ModelStages", RepeatedKeys)
    found = models.tune_boosted_held_out(spark, "", {"rounds": [1, 4], "depth": [1, 3], "learning_rate": [0.3]}).collect()
    best = [r for r in found if r["is_best"]]
    assert len(found) == 4 and len(best) == 1 and best[0]["mean_accuracy"] == max(r["mean_accuracy"] for r in found)
    assert [r["test_accuracy"] is not None for r in found] == [r["is_best"] for r in found]
