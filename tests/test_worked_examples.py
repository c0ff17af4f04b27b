"""Check full operator results on small inputs against hand-calculated values."""

from creaseline.operators import batting, insights, partnerships, seasons, teams, toss
from tests.support import assert_rows, ball, make_match, scorebook


def make_innings(batsman, scores, **overrides):
    return [
        ball(runs=runs, match_id=match_id, batsman=batsman, **overrides)
        for match_id, runs in enumerate(scores)
    ]


def test_score_bracket_bounds_are_inclusive(spark):
    scores = [0, 10, 10, 11, 30, 31, 50, 51, 99, 100] * 3
    book = scorebook(
        spark, deliveries=make_innings("Ash", scores) + make_innings("Bo", scores[:29])
    )
    assert_rows(
        batting.score_brackets(book), [("Ash", 30, 30.0, 20.0, 20.0, 20.0, 10.0)]
    )


def test_dismissals_are_classified_by_first_substring_match(spark):
    kinds = ["caught and bowled", "Caught", "run out ", "hit wicket", None]
    dismissals = [
        ball(batsman="Bo", player_dismissed="Ash", dismissal_kind=kind)
        for kind in kinds
    ]
    book = scorebook(
        spark,
        deliveries=[
            ball(runs=4),
            *dismissals,
            ball(player_dismissed="Never On Strike"),
        ],
    )
    assert_rows(
        batting.dismissal_breakdown(book), [("Ash", 20.0, 20.0, 0.0, 20.0, 0.0, 5)]
    )


def test_first_wicket_is_bucketed_by_overs_and_phase(spark):
    balls = [
        *(ball(over, runs=50, is_wicket=1) for over in (3, 9)),
        ball(6, runs=140, is_wicket=1, inning=2),
        ball(16, runs=180, is_wicket=1, match_id=2),
        *(ball(runs=100, match_id=3, batting_team=team) for team in ("Owls", None)),
    ]
    by_overs = [
        ("1-3", 100.0, 1),
        ("4-6", 140.0, 1),
        ("7+", 180.0, 1),
        ("No Wicket", 100.0, 2),
    ]
    expected = [
        *(("overs", *row) for row in by_overs),
        ("phase", "early", 120.0, 2),
        ("phase", "late", 190.0, 2),
    ]
    assert_rows(
        partnerships.first_wicket_impact(scorebook(spark, deliveries=balls)), expected
    )


def test_team_is_compared_with_its_previous_season(spark):
    matches = [
        make_match(1, season="2022"),
        make_match(2),
        make_match(3, winner="Foxes"),
    ]
    wicket_fields = {"batting_team": "Foxes", "bowling_team": "Owls", "is_wicket": 1}
    balls_2022 = [ball(runs=1, season="2022"), ball(season="2022", **wicket_fields)]
    balls_2024 = [
        ball(runs=1),
        ball(total_runs=1, wide_runs=1),
        ball(**wicket_fields),
        ball(dismissal_kind="run out", **wicket_fields),
    ]
    book = scorebook(spark, cricket_matches=matches, deliveries=balls_2022 + balls_2024)
    assert_rows(
        teams.team_season_change(book).filter("team = 'Owls'").drop("team"),
        [
            ("2022", 1, 1, 100.0, 6.0, 1.0, None, None, None),
            ("2024", 2, 1, 50.0, 12.0, 0.5, -50.0, 6.0, -0.5),
        ],
    )


def test_team_batting_first_is_derived_from_toss(spark):
    matches = [
        make_match(1, toss_winner="Owls", toss_decision="BAT"),
        make_match(2, toss_winner="Foxes", toss_decision="field", winner="No Result"),
        make_match(3, toss_winner="Owls", neutral_venue=1),
    ]
    assert_rows(
        toss.toss_role_win_rate(scorebook(spark, cricket_matches=matches)),
        [
            ("Owls", "home", "bat_first", 2, 1, 50.0),
            ("Foxes", "home", "chase", 2, 0, 0.0),
            (None, "neutral", "bat_first", 1, 0, 0.0),
            ("Owls", "neutral", "chase", 1, 1, 100.0),
        ],
    )


def test_upsets_use_full_season_win_rates(spark):
    upset = make_match(
        1,
        winner="Foxes",
        venue="Oval",
        toss_winner="Owls",
        toss_decision="Field",
        result_margin=4,
    )
    equal_win_rate_matches = [
        make_match(5, season="2023"),
        make_match(6, season="2023", winner="Foxes"),
    ]
    book = scorebook(
        spark,
        cricket_matches=[
            upset,
            make_match(2),
            make_match(3),
            make_match(4, winner="No Result"),
            *equal_win_rate_matches,
        ],
    )
    expected = (
        1,
        "2024",
        "Owls",
        "Foxes",
        "Foxes",
        25.0,
        50.0,
        25.0,
        "Oval",
        "Owls",
        "Field",
        "Foxes",
        4,
    )
    assert_rows(teams.upsets(book), [expected])


def test_long_tenure_requires_at_least_six_seasons(spark):
    scores_by_batsman = {
        "Ash": [0, 0, 0, 10, 10, 10],
        "Bo": [0, 2, 4, 6, 8],
        "Cy": [1, 3],
        "Di": [50],
    }
    balls = [
        row | {"season": str(row["match_id"])}
        for name in scores_by_batsman
        for row in make_innings(name, scores_by_batsman[name])
    ]
    expected = [("long", 1, 30.0, 400.0), ("short", 2, 6.0, 0.0)]
    assert_rows(insights.tenure_variance(scorebook(spark, deliveries=balls)), expected)


def test_computes_all_three_headline_insights(spark):
    early_matches = [
        make_match(match_id, season="2016/17", toss_decision="field")
        for match_id in range(6)
    ]
    tosses = enumerate(["Field", "bat", None, "bat"], start=6)
    recent_matches = [
        make_match(
            match_id,
            toss_decision=decision,
            winner="Foxes" if decision else "No Result",
        )
        for match_id, decision in tosses
    ]
    balls = [ball(6, runs=50), ball(7, runs=99), ball(runs=40, match_id=2)]
    balls.append(ball(runs=38, inning=2, batting_team="Foxes"))
    book = scorebook(
        spark, cricket_matches=early_matches + recent_matches, deliveries=balls
    )
    assert_rows(
        insights.headline_insights(book), [(25.0, 7.0, "Owls", "Foxes", 60.0, 10)]
    )


def test_season_named_all_is_not_double_counted(spark):
    def build_overview(season):
        book = scorebook(
            spark,
            cricket_matches=[make_match(1, season=season)],
            deliveries=[ball(runs=4, season=season)],
        )
        return seasons.season_overview(book)

    assert_rows(
        build_overview("All"), build_overview("2024").filter("season = 'All'").collect()
    )
