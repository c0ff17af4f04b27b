"""Hand-computed test cases for operator edge cases and parameters."""

import random
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

from creaseline import Scorebook
from creaseline.models.win import win_model_calibration
from creaseline.operators import (
    batting,
    bowling,
    chases,
    dot_streaks,
    insights,
    leaders,
    matchups,
    partnerships,
    player_cards,
    ratings,
    rivalries,
    seasons,
    teams,
    venues,
)
from tests.support import assert_rows, ball, make_match, scorebook, collect_tuples


def test_top_scorer_breaks_ties_by_name_with_nulls_last(spark):
    book = scorebook(
        spark,
        deliveries=[ball(runs=4, batsman=name) for name in (None, "ash", "Bo", "Éda")],
    )
    assert_rows(leaders.season_top_scorer(book), [("2024", "Bo", 4)])


def test_dismissal_kind_is_case_sensitive_in_season_leaders_but_not_player_cards(spark):
    kinds = ["bowled", None, "run out", "Run Out", "retired hurt"]
    book = scorebook(
        spark, deliveries=[ball(is_wicket=1, dismissal_kind=kind) for kind in kinds]
    )
    assert leaders.season_top_wicket_taker(book).first().wickets == 3
    assert player_cards.bowling_summary(book).first().wickets == 2
    assert player_cards.bowler_profile(book).first().wickets == 5


def test_equal_scores_have_zero_stddev_and_null_consistency_index(spark):
    book = scorebook(
        spark, deliveries=[ball(runs=7, match_id=match_id) for match_id in range(49)]
    )
    assert_rows(
        batting.batting_consistency(book, min_innings=49),
        [("Ash", 49, 7.0, 0.0, None, None, 700.0, "Owls")],
    )
    assert batting.batting_consistency(book).isEmpty()


def test_histogram_bins_start_at_multiples_of_bin_width(spark):
    book = scorebook(
        spark, deliveries=[ball(runs=runs, match_id=runs) for runs in (-1, 0, 24, 25)]
    )
    assert_rows(
        batting.innings_run_histogram(book, bin_width=25),
        [("Ash", -25, 1), ("Ash", 0, 2), ("Ash", 25, 1)],
    )


def test_seventh_ball_shares_sequence_number_with_first_ball_of_next_over(spark):
    balls = [
        ball(1, 1, 4),
        ball(1, 7, 0, is_wicket=1),
        ball(2, 1, 6, batsman="Cy"),
        ball(1, 8, 1),
        ball(2, 2, 2),
    ]
    partnerships_df = partnerships.opening_partnerships(
        scorebook(spark, deliveries=balls), min_innings=1, good_stand=10
    )
    assert_rows(partnerships_df, [("Ash", "Bo", 1, 10.0, 100.0, True)])


def test_expensive_over_with_null_bowler_has_null_batsman(spark):
    byes = ball(3, 1, 0, total_runs=9, bye_runs=9)
    balls = [
        ball(1, 1, 6, bowler=None),
        ball(2, 1, 2),
        ball(2, 2, 3, batsman=None),
        byes,
    ]
    overs_df = bowling.expensive_overs(scorebook(spark, deliveries=balls), top_n=2)
    assert_rows(overs_df, [(1, 1, 1, None, None, 6), (1, 1, 2, "Zed", None, 5)])


def test_dot_group_size_differs_from_dot_streak_before_wicket(spark):
    """For the sequence 1 . . W . the dot streak before the wicket is 2, while its group contains all 5 balls."""
    balls = [ball(1, 1, 1), ball(1, 2), ball(1, 3), ball(1, 4, is_wicket=1), ball(1, 5)]
    book = scorebook(spark, deliveries=balls)
    assert_rows(
        dot_streaks.dot_group_before_wicket(book, min_wickets=1), [("Zed", 5.0, 1)]
    )
    assert_rows(
        dot_streaks.dots_before_wicket(book, min_balls=1, min_wickets=1),
        [("Zed", 2.0, 1, 80.0, 5)],
    )


def test_dot_streaks_match_reference_implementation_with_duplicate_balls(spark):
    rng, spells = random.Random(3), defaultdict(list)
    for _ in range(3000):
        outcome = (
            rng.randrange(1, 4),
            rng.randrange(1, 5),
            rng.choice([0, 0, 0, 1, 4, -1]),
            int(rng.random() < 0.3),
        )
        spells[f"Player {rng.randrange(200)}"] += [outcome] * rng.choice(
            [1, 1, 2, 3, 5]
        )

    expected_runs, expected_streaks = [], []
    for player, spell in spells.items():
        spell.sort()
        runs = [outcome[2] for outcome in spell]
        start_indices = [
            i for i in range(2, len(runs)) if runs[i] > 0 and runs[i - 2 : i] == [0, 0]
        ]
        runs_after_dots = [sum(runs[i : i + 3]) for i in start_indices]
        dot_mask = "".join("." if scored == 0 else "r" for scored in runs)
        streak_lengths = [
            i - len(dot_mask[:i].rstrip("."))
            for i, outcome in enumerate(spell)
            if outcome[3]
        ]
        expected_runs += (
            [(player, len(runs_after_dots), float(mean(runs_after_dots)))]
            if runs_after_dots
            else []
        )
        expected_streaks += (
            [(player, float(mean(streak_lengths)), len(streak_lengths))]
            if streak_lengths
            else []
        )

    balls = [
        ball(*outcome[:3], is_wicket=outcome[3], batsman=player, bowler=player)
        for player, spell in spells.items()
        for outcome in spell
    ]
    book = scorebook(spark, deliveries=rng.sample(balls, len(balls)))
    assert_rows(dot_streaks.runs_after_dot_streak(book, min_sequences=1), expected_runs)
    assert_rows(
        dot_streaks.dots_before_wicket(book, min_balls=1, min_wickets=1).drop(
            "dot_ball_pct", "balls"
        ),
        expected_streaks,
    )


def test_venue_analysis_counts_super_over_win_twice(spark):
    totals = [(1, "Owls", 100), (2, "Foxes", 100), (3, "Foxes", 5), (4, "Owls", 6)]
    book = scorebook(
        spark,
        cricket_matches=[make_match(1, venue="Oval"), make_match(2, venue="Oval")],
        deliveries=[
            ball(runs=runs, inning=inning, batting_team=team)
            for inning, team, runs in totals
        ],
    )
    assert_rows(
        venues.venue_analysis(book, min_matches=1), [("Oval", 3, 100.0, 53.0, 0.0)]
    )


def test_last_over_has_no_required_rate(spark):
    chase = [
        ball(over, runs=runs, inning=2) for over, runs in [(10, 40), (18, 38), (20, 22)]
    ]
    book = scorebook(
        spark,
        cricket_matches=[make_match(1)],
        deliveries=[ball(runs=99, batting_team="Foxes"), *chase],
    )
    win_rates_df = chases.win_rate_by_required_rate(book)
    assert_rows(
        win_rates_df,
        [("6-8", 1, 100.0, 100.0), ("10-12", 1, 100.0, 100.0), ("14+", 1, 100.0, None)],
    )
    assert_rows(chases.clutch_chases(book), [("Owls", 1, 38.0, 0.0, 1.0)])
    assert chases.clutch_chases(book, min_rate=11).isEmpty()


def test_chase_in_unknown_match_optionally_counts_as_lost(spark):
    balls = [
        ball(runs=139, inning=inning, match_id=match_id)
        for inning in (1, 2)
        for match_id in (1, 2)
    ]
    book = scorebook(spark, cricket_matches=[make_match(1)], deliveries=balls)
    assert_rows(chases.chase_by_target(book), [("140-150", 2, 1, 100.0)])
    assert_rows(
        chases.chase_by_target(book, unknown_as_lost=True), [("140-150", 2, 2, 50.0)]
    )


def test_radar_comparison_normalizes_any_batsman_against_qualified_batsmen(spark):
    scores = {"Ash": [1, 1], "Bo": [2, 2], "Cy": [3]}
    balls = [
        ball(runs=runs, batsman=name, match_id=i)
        for name in scores
        for i, runs in enumerate(scores[name])
    ]
    radar_df = player_cards.radar_comparison(
        scorebook(spark, deliveries=balls), players=["Ash", "Cy"], min_innings=2
    )
    assert_rows(
        radar_df.filter("measure = 'strike_rate'").drop("measure"),
        [("Ash", 100.0, 0.0), ("Cy", 300.0, 200.0)],
    )


def test_season_champions_fall_back_to_last_match_when_no_finals_exist(spark):
    matches = [
        make_match(1, match_date=date(2024, 5, 2), winner="Foxes"),
        make_match(2, match_date=date(2024, 5, 1)),
        make_match(3, season="2023", match_date=None, winner="Foxes"),
        make_match(4, season="2023", match_date=date(2023, 5, 1)),
    ]
    champions_df = seasons.season_champions(scorebook(spark, cricket_matches=matches))
    assert_rows(champions_df, [("2023", "Foxes", 1, 2), ("2024", "Foxes", 1, 2)])
    null_season_final = make_match(5, season=None, match_type="FINAL")
    assert seasons.season_champions(
        scorebook(spark, cricket_matches=[*matches, null_season_final])
    ).isEmpty()


def test_rivalry_streak_is_capped_by_meetings_limit(spark):
    book = scorebook(
        spark,
        cricket_matches=[
            make_match(0, winner="Foxes"),
            *(make_match(match_id) for match_id in range(1, 5)),
        ],
    )
    assert {
        row.streak for row in rivalries.rivalry_recent_meetings(book).collect()
    } == {4}
    assert [
        row.streak
        for row in rivalries.rivalry_recent_meetings(book, meetings=3).collect()
    ] == [3, 3, 3]


def test_death_economy_at_threshold_falls_in_upper_band(spark):
    book = scorebook(
        spark, deliveries=[ball(16, runs=1, bowling_team="Owls"), ball(16, runs=2)]
    )
    bands_df = insights.death_economy_effect(book, cut=12)
    assert_rows(bands_df, [("below", 1, 100.0, 100.0), ("at_or_above", 1, 0.0, -100.0)])
    assert_rows(
        insights.death_economy_effect(book, cut=6), [("at_or_above", 2, 50.0, None)]
    )


def test_ratings_weight_wins_by_opponent_strength(spark):
    results = [("Giants", "Minnows")] * 6 + [("Owls", "Giants"), ("Foxes", "Minnows")]
    matches = [
        make_match(match_id, team1=winner, team2=loser, winner=winner)
        for match_id, (winner, loser) in enumerate(results)
    ]
    book = scorebook(spark, cricket_matches=matches)
    strength = {
        row.team: row.strength for row in ratings.team_strength_ratings(book).collect()
    }
    assert strength["Owls"] > strength["Foxes"] > 1 > strength["Minnows"] > 0
    assert {
        row.strength
        for row in ratings.team_strength_ratings(book, iterations=0).collect()
    } == {1.0}


def test_single_pair_and_team_queries_match_filtered_full_table(spark, awkward):
    book = Scorebook.open(spark, awkward)
    expected_pair_df = matchups.batsman_head_to_head(book).filter(
        "player_a = 'Ash' AND player_b = 'Bo'"
    )
    assert_rows(
        matchups.batsman_duel(book, player_a="Ash", player_b="Bo"),
        collect_tuples(expected_pair_df),
    )
    assert matchups.batsman_duel(book, player_a="Ash", player_b="Nobody").isEmpty()
    expected_team_df = rivalries.team_vs_all(book).filter("team = 'Owls'")
    assert_rows(
        rivalries.one_team_vs_all(book, team="Owls"), collect_tuples(expected_team_df)
    )


def test_scorebook_filters_by_season(spark, awkward):
    book = Scorebook.open(spark, awkward)
    by_season = {
        row[0]: row[1:]
        for row in collect_tuples(seasons.season_overview(book.in_season("All")))
    }
    assert_rows(
        seasons.season_overview(book.in_season("2015")),
        [("2015", *by_season["2015"]), ("All", *by_season["2015"])],
    )


@pytest.mark.parametrize(
    ("analysis", "parameter"),
    [
        (batting.innings_run_histogram, "bin_width"),
        (teams.rolling_form, "window"),
        (ratings.team_strength_ratings, "iterations"),
        (win_model_calibration, "bands"),
    ],
)
def test_invalid_parameter_raises_value_error(analysis, parameter):
    with pytest.raises(ValueError, match=parameter):
        analysis(Scorebook.of(), **{parameter: -1})
