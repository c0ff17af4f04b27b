"""Registry of all analyses by name, with their topics and display sort orders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from creaseline.models import features, score, styles, win
from creaseline.operators import (
    audit,
    batting,
    bowling,
    charts,
    chases,
    dot_streaks,
    estimates,
    insights,
    leaders,
    matchups,
    partnerships,
    player_cards,
    quality,
    ratings,
    rivalries,
    scoring_patterns,
    seasons,
    teams,
    toss,
    venues,
)
from creaseline.scorebook import Scorebook
from creaseline.sources.schemas import BATSMAN_HAND


@dataclass(frozen=True)
class Analysis:
    """A function that builds a DataFrame from a Scorebook, with its metadata.

    `order` lists the display sort columns, with a '-' prefix for descending. It is separate from `build` so that
    jobs that only write a table avoid a sort. `needs` names an optional deliveries column that the analysis
    requires. `matrix` names the row, column and value fields of a result displayed as a pivot table, and `blank` is
    the fill value for its null cells. `keep` saves the fitted model to the same output version as the result.
    """

    build: Callable[..., DataFrame]
    order: str
    needs: str | None = None
    matrix: str | None = None
    blank: int | None = None
    keep: Callable[[Scorebook, str], None] | None = None

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def purpose(self) -> str:
        return self.build.__doc__.splitlines()[0]

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort the analysis result for display."""
        sort_keys = [
            desc(key[1:]) if key.startswith("-") else asc_nulls_last(key)
            for key in self.order.split()
        ]
        return df.orderBy(*sort_keys)

    def as_matrix(self, df: DataFrame) -> DataFrame:
        """Pivot the result to wide format. Fails if the distinct pivot values exceed spark.sql.pivotMaxValues."""
        row_col, pivot_col, value_col = self.matrix.split()
        pivoted = (
            df.groupBy(row_col).pivot(pivot_col).agg(F.max(value_col)).orderBy(row_col)
        )
        return pivoted if self.blank is None else pivoted.fillna(self.blank)


TOPICS = {
    "batting": (
        Analysis(leaders.season_top_scorer, "season"),
        Analysis(batting.batting_consistency, "-consistency_index -avg_runs batsman"),
        Analysis(batting.strike_rate_by_phase, "-death_sr batsman"),
        Analysis(batting.boundary_analysis, "-boundary_percentage -total_runs batsman"),
        Analysis(batting.batsman_vs_team, "-avg_runs -strike_rate batsman opposition"),
        Analysis(
            partnerships.opening_partnerships,
            "-fifty_plus_pct -avg_partnership_runs batter1 batter2",
        ),
        Analysis(partnerships.first_wicket_impact, "scheme wicket_bucket"),
        Analysis(dot_streaks.runs_after_dot_streak, "-avg_runs_next_3_balls batsman"),
        Analysis(batting.score_brackets, "-innings batsman"),
        Analysis(batting.dismissal_breakdown, "-dismissals batsman"),
        Analysis(batting.season_runs, "batsman season"),
        Analysis(batting.career_trajectory, "batsman season"),
        Analysis(batting.experience_curve, "career_year"),
        Analysis(batting.innings_run_histogram, "batsman bin_start"),
        Analysis(
            matchups.top_matchup_strike_rate,
            "batsman bowler",
            matrix="batsman bowler strike_rate",
        ),
        Analysis(matchups.batsman_head_to_head, "-matches player_a player_b"),
        Analysis(matchups.batsman_duel, "player_a"),
        Analysis(player_cards.batting_summary, "-runs batsman"),
        Analysis(player_cards.batsman_profile, "-runs batsman"),
        Analysis(player_cards.batting_radar, "-innings batsman"),
        Analysis(
            player_cards.radar_comparison,
            "measure batsman",
            matrix="measure batsman score",
        ),
        Analysis(charts.consistency_scatter, "-consistency batsman"),
    ),
    "bowling": (
        Analysis(leaders.season_top_wicket_taker, "season"),
        Analysis(bowling.economy_by_phase, "death_economy bowler"),
        Analysis(bowling.dot_ball_pressure, "-dot_ball_pct economy bowler"),
        Analysis(bowling.death_specialists, "death_economy -wickets bowler"),
        Analysis(bowling.bowler_vs_hand, "economy bowler hand", needs=BATSMAN_HAND),
        Analysis(dot_streaks.dot_group_before_wicket, "-avg_dots_before_wicket bowler"),
        Analysis(dot_streaks.dots_before_wicket, "-avg_dots_before_wicket bowler"),
        Analysis(bowling.bowling_discipline, "discipline_score bowler"),
        Analysis(bowling.wicket_timing, "bowler over_number"),
        Analysis(
            bowling.wicket_timing_matrix,
            "bowler over_number",
            matrix="bowler over_number wickets",
        ),
        Analysis(
            bowling.expensive_overs, "-runs_conceded match_id inning over_number bowler"
        ),
        Analysis(bowling.powerplay_vs_death, "powerplay_economy death_economy bowler"),
        Analysis(bowling.wicket_kinds, "bowler -wickets dismissal_kind"),
        Analysis(bowling.wicket_type_shares, "-total_wickets bowler"),
        Analysis(
            matchups.top_matchup_economy,
            "batsman bowler",
            matrix="batsman bowler economy",
        ),
        Analysis(player_cards.bowling_summary, "-wickets bowler"),
        Analysis(player_cards.bowler_profile, "bowler season"),
        Analysis(charts.death_bowling_bubbles, "economy -wickets bowler"),
    ),
    "team": (
        Analysis(toss.toss_role_win_rate, "-win_rate team venue_type batting_role"),
        Analysis(
            toss.toss_decision_win_rate,
            "team toss_decision",
            matrix="team toss_decision win_rate",
            blank=0,
        ),
        Analysis(toss.toss_field_trend, "season"),
        Analysis(scoring_patterns.powerplay_by_outcome, "season outcome"),
        Analysis(scoring_patterns.run_rate_by_over, "over_number outcome"),
        Analysis(scoring_patterns.run_rate_by_result, "over_number outcome"),
        Analysis(scoring_patterns.team_powerplay_averages, "-powerplay_score team"),
        Analysis(venues.venue_analysis, "-avg_first_innings_score venue"),
        Analysis(venues.venue_chase_rates, "-avg_first_innings_score venue"),
        Analysis(venues.venue_averages, "-venue_avg_score venue"),
        Analysis(partnerships.top_partnerships, "-runs batter1 batter2"),
        Analysis(chases.win_rate_by_required_rate, "rr_bucket"),
        Analysis(chases.chase_by_target, "bucket_order"),
        Analysis(chases.clutch_chases, "-win_rate batting_team"),
        Analysis(teams.team_season_change, "team season"),
        Analysis(teams.upsets, "-gap -season match_id"),
        Analysis(teams.rolling_form, "team season match_number"),
        Analysis(teams.home_away_by_city, "team home_away"),
        Analysis(teams.home_away_by_venue, "team venue_type"),
        Analysis(teams.team_best_venue, "team"),
        Analysis(ratings.team_strength_ratings, "-strength team"),
        Analysis(
            rivalries.head_to_head,
            "team_a team_b",
            matrix="team_a team_b team_a_win_pct",
        ),
        Analysis(rivalries.team_vs_all, "team opponent"),
        Analysis(rivalries.one_team_vs_all, "opponent"),
        Analysis(rivalries.rivalry_summary, "-matches team_a team_b"),
        Analysis(rivalries.rivalry_venues, "team_a team_b venue winner"),
        Analysis(rivalries.rivalry_recent_meetings, "team_a team_b recency"),
    ),
    "overview": (
        Analysis(seasons.season_overview, "season"),
        Analysis(
            seasons.season_champions,
            "season champion",
            matrix="season champion titles",
            blank=0,
        ),
        Analysis(seasons.selector_lists, "list_name place"),
        Analysis(leaders.all_time_leaders, "board place"),
        Analysis(leaders.phase_heatmaps, "metric -balls player"),
        Analysis(
            quality.data_quality_report, "table_name metric -count_value column_name"
        ),
        Analysis(teams.match_ledger, "match_id"),
        Analysis(audit.store_audit, "table_name -faulty_rows fault"),
        Analysis(estimates.approx_distinct_players, "season"),
        Analysis(estimates.approx_score_percentiles, "season"),
    ),
    "insights": (
        Analysis(insights.headline_insights, "lopsided_team"),
        Analysis(insights.tenure_variance, "tenure"),
        Analysis(insights.death_economy_effect, "-economy_band"),
        Analysis(insights.highest_scoring_venue, "venue"),
        Analysis(insights.biggest_upset, "match_id"),
    ),
    "models": (
        Analysis(features.win_model_features, "match_id inning batting_team"),
        Analysis(
            win.win_probability_model,
            "match_id inning batting_team",
            keep=win.keep_win_model,
        ),
        Analysis(win.win_factors, "importance"),
        Analysis(win.win_model_calibration, "band_start"),
        Analysis(features.score_model_features, "match_id inning batting_team"),
        Analysis(
            score.score_predictor,
            "match_id inning batting_team",
            keep=score.keep_score_model,
        ),
        Analysis(features.batting_style_features, "batsman"),
        Analysis(
            styles.batting_style_clusters,
            "cluster -strike_rate batsman",
            keep=styles.keep_centres,
        ),
        Analysis(styles.batting_style_centres, "cluster"),
        Analysis(styles.batting_style_scatter, "-runs batsman"),
    ),
}

ANALYSES = {
    analysis.name: analysis for analyses in TOPICS.values() for analysis in analyses
}


def find_analysis(name: str) -> Analysis:
    """Look up an analysis by name. Raise ValueError listing the valid names if it is unknown."""
    if name not in ANALYSES:
        raise ValueError(
            f"unknown analysis {name!r}; choose from {', '.join(sorted(ANALYSES))}"
        )
    return ANALYSES[name]
