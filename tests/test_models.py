"""Compare the models with NumPy reference implementations."""

import logging

import numpy as np
import pytest

from creaseline import Scorebook
from creaseline.jobs import training
from creaseline.jobs.export import CSV_OPTIONS
from creaseline.models import score, styles, win
from creaseline.models.features import batting_style_features
from creaseline.models.linear import LinearModel
from creaseline.plans.statements import load_sql_statements
from creaseline.queries import jobs
from creaseline.sources.tables import read_table
from tests.support import (
    assert_rows,
    assert_same_table,
    ball,
    make_match,
    read_rows,
    run_sql,
    scorebook,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["tiny", "league", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def book(spark, folder):
    return Scorebook.open(spark, folder)


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def newton_fit(examples):
    """Fit an L2-regularized logistic regression on the training split using Newton's method.

    Return the coefficients and the predicted probabilities for all rows.
    """
    features = examples[list(win.WIN_FEATURES)].to_numpy(float)
    train_mask = (examples.split == "train").to_numpy()
    design_matrix = with_intercept(
        (features - features[train_mask].mean(0)) / features[train_mask].std(0)
    )
    x_train = design_matrix[train_mask]
    y_train = examples.win.to_numpy()[train_mask]
    weights = np.zeros(6)
    penalty = np.diag([0.0] + [1.0] * 5)
    for _ in range(30):
        probabilities = sigmoid(x_train @ weights)
        hessian = (
            x_train.T @ (x_train * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probabilities - y_train) + penalty @ weights
        )
    return dict(zip(win.WIN_FEATURES, weights[1:])), sigmoid(design_matrix @ weights)


def assert_quarter_held_out(examples):
    assert (
        abs((examples.split == "test").sum() - len(examples) / 4)
        <= 2 * len(examples) ** 0.5
    )


def test_win_probabilities_match_reference_fit(book, folder):
    result_df = win.win_probability_model(book)
    predictions = result_df.toPandas()
    assert np.abs(predictions.predicted_prob - newton_fit(predictions)[1]).max() < 1e-4
    assert (predictions.predicted_class == (predictions.predicted_prob > 0.5)).all()
    for _, examples in predictions.groupby("win"):
        assert_quarter_held_out(examples)
    examples = result_df.drop("split", "predicted_prob", "predicted_class")
    assert_same_table(
        examples, run_sql(folder, load_sql_statements()["win_model_features"])
    )


def test_win_factors_match_reference_coefficients_and_metrics(book):
    predictions = win.win_probability_model(book).toPandas()
    factors = win.win_factors(book).orderBy("importance").collect()
    coefficients = newton_fit(predictions)[0]
    test_set = predictions[predictions.split == "test"]
    margins = np.subtract.outer(
        *(test_set.predicted_prob[test_set.win == label].to_numpy() for label in (1, 0))
    )
    assert [factor.importance for factor in factors] == [1, 2, 3, 4, 5]
    assert [factor.feature for factor in factors] == sorted(
        coefficients, key=lambda name: -abs(coefficients[name])
    )
    for factor in factors:
        assert factor.coefficient == pytest.approx(
            coefficients[factor.feature], abs=1e-3
        )
        assert factor.direction == ("Helps" if factor.coefficient >= 0 else "Hurts")
        assert factor.examples == len(predictions)
        assert factor.accuracy == pytest.approx(
            (test_set.predicted_class == test_set.win).mean()
        )
        assert factor.roc_auc == pytest.approx((np.sign(margins).mean() + 1) / 2)


def test_training_split_fit_approximates_full_dataset_fit(book):
    fit = book.once(win.fit_win_model)
    examples = fit.examples.toPandas()
    coefficients, probabilities = newton_fit(examples.assign(split="train"))
    margins = np.subtract.outer(
        *(probabilities[examples.win == label] for label in (1, 0))
    )
    error_scale = len(examples) ** -0.5
    for factor in win.win_factors(book).collect():
        assert abs(factor.coefficient - coefficients[factor.feature]) <= 8 * error_scale
        assert (
            abs(factor.accuracy - ((probabilities > 0.5) == examples.win).mean())
            <= 6 * error_scale
        )
        assert (
            abs(factor.roc_auc - (np.sign(margins).mean() + 1) / 2) <= 6 * error_scale
        )
    (mean_logit,) = (
        fit.examples.select(fit.model.score().alias("score")).groupBy().avg().first()
    )
    assert (
        abs(mean_logit - np.log(probabilities / (1 - probabilities)).mean())
        <= 8 * error_scale
    )


def test_win_model_converges_with_outlier_innings(spark, league):
    book = Scorebook.open(spark, league)
    overs_df = book.deliveries.where("match_id % 100 = 0 AND over_number = 2")
    outliers_df = overs_df.selectExpr("*", "explode(sequence(1, 3000)) AS copy").drop(
        "copy"
    )
    book = Scorebook.of(
        cricket_matches=book.matches, deliveries=book.deliveries.union(outliers_df)
    )
    predictions = win.win_probability_model(book).toPandas()
    assert predictions.powerplay_score.max() > 10_000
    assert np.abs(predictions.predicted_prob - newton_fit(predictions)[1]).max() < 1e-3


def test_models_outperform_baseline_on_held_out_innings(spark, league):
    book = Scorebook.open(spark, league)
    assert win.fit_win_model(book).model.metrics["roc_auc"] > 0.55
    assert score.fit_score_model(book).model.metrics["r2"] > 0.3


def test_predicted_scores_match_least_squares_solution(book, folder):
    predictions = score.score_predictor(book).toPandas()
    design_matrix = with_intercept(predictions[list(score.SCORE_FEATURES)])
    train_mask = predictions.split == "train"
    weights = np.linalg.lstsq(
        design_matrix[train_mask], predictions.final_score[train_mask], rcond=None
    )[0]
    assert np.abs(predictions.predicted_score - design_matrix @ weights).max() < 1e-4
    assert_quarter_held_out(predictions)

    test_set = predictions[~train_mask]
    r2 = 1 - (
        (test_set.final_score - test_set.predicted_score) ** 2
    ).mean() / test_set.final_score.var(ddof=0)
    assert predictions.test_r2.tolist() == pytest.approx([r2] * len(predictions))

    venues = predictions.match_id.map(
        {row["match_id"]: row["venue"] for row in read_rows(folder, "cricket_matches")}
    )
    test_venue_counts = venues[~train_mask].value_counts()
    top_venues = sorted(
        test_venue_counts.index, key=lambda venue: (-test_venue_counts[venue], venue)
    )[:8]
    assert (
        predictions.venue_group == venues.where(venues.isin(top_venues), "Other")
    ).all()


def test_regressions_handle_constant_feature(spark):
    """With a single venue, the venue average is constant across all examples."""
    deliveries = [
        ball(
            over,
            runs=match_id % 7 * factor,
            match_id=match_id,
            is_wicket=int(match_id % 3 == 0),
        )
        for match_id in range(60)
        for over, factor in ((1, 1), (15, 2))
    ]
    matches = [
        make_match(match_id, venue="Oval", winner=["Owls", "Foxes"][match_id % 7 < 3])
        for match_id in range(60)
    ]
    book = scorebook(spark, deliveries=deliveries, cricket_matches=matches)
    predictions = score.score_predictor(book).collect()
    assert all(
        row.predicted_score == pytest.approx(row.final_score, abs=1e-3)
        for row in predictions
    )
    coefficients = dict(
        collect_tuples(win.win_factors(book).select("feature", "coefficient"))
    )
    assert coefficients["venue_avg_score"] == 0 and coefficients["powerplay_score"] > 1


@pytest.mark.parametrize(
    "matches", [0, 1, 9], ids=["no example", "one example", "only wins"]
)
def test_models_preserve_output_shape_with_insufficient_training_data(spark, matches):
    book = scorebook(
        spark,
        deliveries=[
            ball(runs=match_id, match_id=match_id) for match_id in range(matches)
        ],
        cricket_matches=[
            make_match(match_id, venue="Oval") for match_id in range(matches)
        ],
    )
    assert (
        len(win.win_probability_model(book).collect())
        == len(score.score_predictor(book).collect())
        == matches
    )
    factors = win.win_factors(book).collect()
    assert len(factors) == 5
    assert matches or {
        (factor.coefficient, factor.direction, factor.accuracy) for factor in factors
    } == {(None,) * 3}
    assert styles.batting_style_clusters(book).collect() == []


def test_score_fixtures_returns_expected_features_and_probabilities(
    spark, folder, book
):
    statements = load_sql_statements()
    team_averages = {
        team: means
        for team, _, *means in collect_tuples(
            run_sql(folder, statements["team_powerplay_averages"])
        )
    }
    venue_stats = {
        venue: stats
        for venue, *stats in collect_tuples(
            run_sql(folder, statements["venue_averages"])
        )
    }
    fallback_mean = float(
        np.mean([mean for _, mean in venue_stats.values() if mean is not None])
    )
    model = book.once(win.fit_win_model).model

    expected = []
    for fixture in read_rows(folder, "upcoming_fixtures"):
        toss_winner = fixture["toss_winner"]
        won_toss = {
            side: int(toss_winner is not None and fixture[side] == toss_winner)
            for side in ("team_a", "team_b")
        }
        match_count, mean = venue_stats.get(fixture["venue"], (0, None))
        features = [
            *team_averages.get(fixture["team_a"], (None, None)),
            won_toss["team_a"],
            won_toss["team_a" if fixture["toss_decision"] == "bat" else "team_b"],
            fallback_mean if mean is None else mean,
        ]
        weights = [model.weights[name] for name in win.WIN_FEATURES]
        probability = (
            None
            if None in features
            else float(sigmoid(model.intercept + np.dot(features, weights)))
        )
        expected.append((fixture["fixture_id"], *features, match_count, probability))
    fixtures_df = spark.read.parquet(f"{folder}/upcoming_fixtures.parquet")
    assert_rows(win.score_fixtures(fixtures_df, book), expected)


def test_saved_models_reproduce_original_predictions(spark, tiny, tmp_path):
    model_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")
    wins_df = training.train_win_model(spark, tiny, model_dir)
    scores_df = training.train_score_model(spark, tiny, model_dir)
    saved_win_model, saved_score_model = (
        LinearModel.load(spark, model_dir, name)
        for name in (win.WIN_MODEL, score.SCORE_MODEL)
    )
    assert wins_df.where(
        wins_df.predicted_prob != win.win_probability(saved_win_model)
    ).isEmpty()
    assert scores_df.where(
        scores_df.predicted_score != saved_score_model.score()
    ).isEmpty()
    columns = "match_id", "inning", "predicted_score"
    training.predict_final_scores(spark, tiny, model_dir, output_dir)
    assert_same_table(
        read_table(spark, output_dir, "predicted_scores").select(*columns),
        scores_df.select(*columns),
    )

    retrained_df = training.score_fixtures(spark, tiny, tiny, output_dir)
    csv_dir = str(tmp_path / "fixtures")
    fixtures_df = read_table(spark, tiny, "upcoming_fixtures")
    fixtures_df.write.options(**CSV_OPTIONS).csv(f"{csv_dir}/upcoming_fixtures.csv")
    forecasts_df = training.publish_fixture_forecasts(
        spark, csv_dir, model_dir, output_dir
    )
    saved_probs, retrained_probs = (
        dict(collect_tuples(df.select("fixture_id", "win_probability")))
        for df in (forecasts_df, retrained_df)
    )
    assert saved_probs == pytest.approx(retrained_probs, abs=1e-6)
    assert (
        read_table(spark, output_dir, "fixture_forecasts").count()
        == fixtures_df.count()
    )
    assert_same_table(
        forecasts_df.select(*forecasts_df.columns[:4]),
        fixtures_df.drop("toss_winner", "toss_decision"),
    )

    factors = win.win_factors(Scorebook.open(spark, tiny)).orderBy("importance").take(3)
    factor_values = [
        value
        for factor in factors
        for value in (factor.feature, factor.coefficient, factor.direction)
    ]
    (published_summary,) = (
        forecasts_df.select(*forecasts_df.columns[6:]).distinct().collect()
    )
    assert list(published_summary) == pytest.approx(
        [factors[0].accuracy, *factor_values], abs=1e-6
    )


def test_forecasts_without_fitted_model_return_all_fixtures_with_null_predictions(
    spark, tmp_path
):
    fixture = {"fixture_id": 1, "team_a": "Owls", "venue": "Oval"}
    folder = write_tables(
        tmp_path, deliveries=[], cricket_matches=[], upcoming_fixtures=[fixture]
    )
    assert_rows(
        jobs.publish_fixture_forecasts(spark, folder),
        [(1, "Owls", None, "Oval", 0, *[None] * 11)],
    )


def compute_inertia(points, cluster_mask):
    return sum(
        ((cluster - cluster.mean(0)) ** 2).sum()
        for cluster in (points[cluster_mask], points[~cluster_mask])
        if len(cluster)
    )


def find_min_inertia(points, restarts=10):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), 2, replace=False)]
        for _ in range(100):
            cluster_mask = ((points - centroids[0]) ** 2).sum(1) <= (
                (points - centroids[1]) ** 2
            ).sum(1)
            centroids = np.array(
                [points[cluster_mask].mean(0), points[~cluster_mask].mean(0)]
            )
        inertias.append(compute_inertia(points, cluster_mask))
    return min(inertias)


@pytest.mark.parametrize("min_innings", [5, 20])
def test_batting_style_clusters_have_low_inertia_and_are_labelled_by_strike_rate(
    book, min_innings
):
    result_df = styles.batting_style_clusters(book, min_innings=min_innings)
    batsmen = result_df.toPandas()
    features = batsmen[list(styles.STYLE_FEATURES)].fillna(0).to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    aggressor_mask = (batsmen.cluster == "Aggressor").to_numpy()
    assert compute_inertia(points, aggressor_mask) <= 1.02 * find_min_inertia(points)
    assert features[aggressor_mask, 1].mean() > features[~aggressor_mask, 1].mean()
    assert_rows(
        result_df.drop("cluster"),
        collect_tuples(batting_style_features(book, min_innings=min_innings)),
    )


def test_batting_styles_do_not_depend_on_partitioning(spark, league):
    book = Scorebook.open(spark, league)
    repartitioned_book = Scorebook.of(deliveries=book.deliveries.repartition(13))
    assert_rows(
        styles.batting_style_clusters(repartitioned_book),
        collect_tuples(styles.batting_style_clusters(book)),
    )


def test_batsmen_with_identical_features_are_assigned_to_anchor_cluster(spark):
    book = scorebook(
        spark, deliveries=[ball(runs=1, batsman=name) for name in ("Ash", "Bo", "Cy")]
    )
    assert {
        row.cluster
        for row in styles.batting_style_clusters(book, min_innings=1).collect()
    } == {"Anchor"}


def test_style_centroids_and_medians_are_reported(spark, league, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="creaseline"):
        batsmen = training.find_batting_styles(spark, league, str(tmp_path)).toPandas()
    assert "Aggressor" in caplog.text and "median_strike_rate" in caplog.text
    medians = batsmen.avg_runs.median(), batsmen.strike_rate.median()
    expected = [
        (cluster, len(members), *members[list(styles.STYLE_FEATURES)].mean(), *medians)
        for cluster, members in batsmen.groupby("cluster")
    ]
    assert_rows(read_table(spark, str(tmp_path), styles.STYLE_MODEL), expected)
    assert_rows(styles.batting_style_centres(Scorebook.open(spark, league)), expected)


def test_style_scatter_labels_top_scorers(book, folder):
    runs = dict(
        collect_tuples(
            run_sql(
                folder,
                "SELECT batsman, sum(batsman_runs)::BIGINT FROM deliveries GROUP BY ALL",
            )
        )
    )
    batsmen = styles.batting_style_clusters(book, min_innings=5).toPandas()
    top_scorers = sorted(batsmen.batsman, key=lambda name: (-runs[name], name))[:3]
    medians = batsmen.avg_runs.median(), batsmen.strike_rate.median()
    expected = [
        (
            name,
            cluster,
            innings,
            runs[name],
            avg_runs,
            strike_rate,
            name in top_scorers,
            *medians,
        )
        for name, cluster, innings, avg_runs, strike_rate, *_ in batsmen.itertuples(
            index=False
        )
    ]
    assert_rows(styles.batting_style_scatter(book, min_innings=5, labels=3), expected)


def test_calibration_compares_predicted_and_observed_win_rates_on_test_split(book):
    test_set = win.win_probability_model(book).toPandas().query("split == 'test'")
    bins = test_set.groupby(np.floor(test_set.predicted_prob * 4) / 4)
    expected = [
        (bin_start, len(group), group.predicted_prob.mean(), group.win.mean())
        for bin_start, group in bins
    ]
    assert_rows(win.win_model_calibration(book, bands=4), expected)
