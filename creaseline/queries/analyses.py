"""Wrappers that run the analyses in `creaseline.operators` and `creaseline.models` against a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import features, styles, win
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


def season_top_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Find each season's leading run scorer."""
    return leaders.season_top_scorer(Scorebook.open(spark, folder))


def batting_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experienced batsman's consistency as mean score divided by standard deviation."""
    return batting.batting_consistency(Scorebook.open(spark, folder))


def strike_rate_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each batsman's strike rate in the powerplay, the middle overs and the death overs."""
    return batting.strike_rate_by_phase(Scorebook.open(spark, folder))


def boundary_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of runs from fours and sixes for each non-null batsman."""
    return batting.boundary_analysis(Scorebook.open(spark, folder))


def batsman_vs_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each batsman's mean score and strike rate against each opposing team."""
    return batting.batsman_vs_team(Scorebook.open(spark, folder))


def opening_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Rate regular opening pairs by their runs before the first wicket and by how often they reach fifty."""
    return partnerships.opening_partnerships(Scorebook.open(spark, folder))


def first_wicket_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise final scores by the over of the first wicket, using two published bucketing schemes."""
    return partnerships.first_wicket_impact(Scorebook.open(spark, folder))


def runs_after_dot_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Measure batsmen's runs after two consecutive dot balls, over the scoring delivery and the next two."""
    return dot_streaks.runs_after_dot_streak(Scorebook.open(spark, folder))


def score_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each regular batsman's innings in five score buckets; the last is a catch-all."""
    return batting.score_brackets(Scorebook.open(spark, folder))


def dismissal_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Show how the highest run scorers get out. 'caught and bowled' counts as bowled."""
    return batting.dismissal_breakdown(Scorebook.open(spark, folder))


def season_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum runs by batsman and season, including null keys so that the result reconciles with the overall total."""
    return batting.season_runs(Scorebook.open(spark, folder))


def career_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute runs, average and strike rate by season for each non-null batsman."""
    return batting.career_trajectory(Scorebook.open(spark, folder))


def experience_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate batting performance by number of seasons played. Missed seasons are not counted."""
    return batting.experience_curve(Scorebook.open(spark, folder))


def innings_run_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of scores for each non-null batsman. Empty bins are omitted."""
    return batting.innings_run_histogram(Scorebook.open(spark, folder))


def top_matchup_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the strike rates of the top batsmen against the top bowlers they have faced."""
    return matchups.top_matchup_strike_rate(Scorebook.open(spark, folder))


def batsman_duel(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each of the two highest run scorers outscored the other in a match."""
    return matchups.batsman_duel(Scorebook.open(spark, folder))


def batsman_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of non-null batsmen who batted in the same match, count how often each outscored the other."""
    return matchups.batsman_head_to_head(Scorebook.open(spark, folder))


def batting_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each non-null batsman's career for player comparison. Ball counts include only legal deliveries."""
    return player_cards.batting_summary(Scorebook.open(spark, folder))


def batsman_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute batting page metrics. Unlike in `batting_summary`, no-balls count as faced and null rates become 0."""
    return player_cards.batsman_profile(Scorebook.open(spark, folder))


def batting_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale six batting measures to 0-100 based on regular batsmen. Others can fall outside that range."""
    return player_cards.batting_radar(Scorebook.open(spark, folder))


def radar_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare raw and scaled values per radar axis, by default for the two regular batsmen with the most runs."""
    return player_cards.radar_comparison(Scorebook.open(spark, folder))


def consistency_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Build scatter data of mean score vs. mean / sample stddev for non-null batsmen; label the most consistent."""
    return charts.consistency_scatter(Scorebook.open(spark, folder))


def season_top_wicket_taker(spark: SparkSession, folder: str) -> DataFrame:
    """Find each season's leading wicket taker."""
    return leaders.season_top_wicket_taker(Scorebook.open(spark, folder))


def economy_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bowler's economy rate in the powerplay, the middle overs and the death overs."""
    return bowling.economy_by_phase(Scorebook.open(spark, folder))


def dot_ball_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Rate bowlers by dot balls, economy rate, and economy rate discounted by dot ball share."""
    return bowling.dot_ball_pressure(Scorebook.open(spark, folder))


def death_specialists(spark: SparkSession, folder: str) -> DataFrame:
    """Rate bowlers who regularly bowl the last five overs. `all_wickets` counts every dismissal, including run outs."""
    return bowling.death_specialists(Scorebook.open(spark, folder))


def bowler_vs_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bowler's record against left-handers and right-handers. Requires the `batsman_hand` column."""
    return bowling.bowler_vs_hand(Scorebook.open(spark, folder))


def dot_group_before_wicket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the published pressure metric: mean size of the dot ball group containing the ball before a wicket."""
    return dot_streaks.dot_group_before_wicket(Scorebook.open(spark, folder))


def dots_before_wicket(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each non-null bowler's dot ball streak immediately before a wicket. Streaks can span overs."""
    return dot_streaks.dots_before_wicket(Scorebook.open(spark, folder))


def bowling_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bowler's wide and no-ball rates. `established` flags non-null bowlers with a large enough sample."""
    return bowling.bowling_discipline(Scorebook.open(spark, folder))


def wicket_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bowler's wickets by over of the innings."""
    return bowling.wicket_timing(Scorebook.open(spark, folder))


def wicket_timing_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the top bowlers' wickets by over, zero-filled across the overs in which any of them took a wicket."""
    return bowling.wicket_timing_matrix(Scorebook.open(spark, folder))


def expensive_overs(spark: SparkSession, folder: str) -> DataFrame:
    """List the most expensive overs, with each over's top scorer when the bowler is not null."""
    return bowling.expensive_overs(Scorebook.open(spark, folder))


def powerplay_vs_death(spark: SparkSession, folder: str) -> DataFrame:
    """Compare economy and wickets in the powerplay and the death overs, for bowlers who regularly bowl in both."""
    return bowling.powerplay_vs_death(Scorebook.open(spark, folder))


def wicket_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dismissals on each bowler's deliveries by recorded dismissal type."""
    return bowling.wicket_kinds(Scorebook.open(spark, folder))


def wicket_type_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each dismissal type for the non-null bowlers with the most wickets of any type."""
    return bowling.wicket_type_shares(Scorebook.open(spark, folder))


def top_matchup_economy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute balls, runs off the bat, dismissals and economy for the top batsmen against the top bowlers."""
    return matchups.top_matchup_economy(Scorebook.open(spark, folder))


def bowling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each non-null bowler's career for player comparison."""
    return player_cards.bowling_summary(Scorebook.open(spark, folder))


def bowler_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bowling page metrics by season and for 'All'. Unlike in `bowling_summary`, every dismissal counts."""
    return player_cards.bowler_profile(Scorebook.open(spark, folder))


def death_bowling_bubbles(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data of death-over economy vs. all wickets for non-null bowlers; label the most economical."""
    return charts.death_bowling_bubbles(Scorebook.open(spark, folder))


def toss_role_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's win rate batting first and chasing, at neutral venues and at all others ('home')."""
    return toss.toss_role_win_rate(Scorebook.open(spark, folder))


def toss_decision_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's win rate after winning the toss, by recorded toss decision."""
    return toss.toss_decision_win_rate(Scorebook.open(spark, folder))


def toss_field_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Track how often toss winners choose to field in each season, and flag the season with the largest increase."""
    return toss.toss_field_trend(Scorebook.open(spark, folder))


def powerplay_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the powerplay scores of winning and losing teams in each season: mean, range and spread."""
    return scoring_patterns.powerplay_by_outcome(Scorebook.open(spark, folder))


def run_rate_by_over(spark: SparkSession, folder: str) -> DataFrame:
    """Compare winning and losing teams' runs by over. Super over runs count towards the team's first over."""
    return scoring_patterns.run_rate_by_over(Scorebook.open(spark, folder))


def run_rate_by_result(spark: SparkSession, folder: str) -> DataFrame:
    """Compare non-null teams' runs by over, using the winner in `matches` rather than the copy in `deliveries`."""
    return scoring_patterns.run_rate_by_result(Scorebook.open(spark, folder))


def team_powerplay_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's mean score and mean wickets lost in the powerplay."""
    return scoring_patterns.team_powerplay_averages(Scorebook.open(spark, folder))


def venue_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise first-innings scores and chase success by venue."""
    return venues.venue_analysis(Scorebook.open(spark, folder))


def venue_chase_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each venue's mean first-innings score and chase win rate. A super over win counts once."""
    return venues.venue_chase_rates(Scorebook.open(spark, folder))


def venue_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each non-null venue's match count and mean first-innings total (null if it has no deliveries)."""
    return venues.venue_averages(Scorebook.open(spark, folder))


def top_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """List the batting pairs with the most combined runs off the bat."""
    return partnerships.top_partnerships(Scorebook.open(spark, folder))


def win_rate_by_required_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chase win rate by the required run rate after each over."""
    return chases.win_rate_by_required_rate(Scorebook.open(spark, folder))


def chase_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise chase success by target size."""
    return chases.chase_by_target(Scorebook.open(spark, folder))


def clutch_chases(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise team results when the required rate exceeds ten late in a chase. `win_rate` ranges from 0 to 1."""
    return chases.clutch_chases(Scorebook.open(spark, folder))


def team_season_change(spark: SparkSession, folder: str) -> DataFrame:
    """Track each team's win rate, scoring rate and wicket taking, and their change since its previous season."""
    return teams.team_season_change(Scorebook.open(spark, folder))


def upsets(spark: SparkSession, folder: str) -> DataFrame:
    """List the matches won by the team with the worse full-season record, which includes later matches."""
    return teams.upsets(Scorebook.open(spark, folder))


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's win percentage over a rolling window of matches within each season."""
    return teams.rolling_form(Scorebook.open(spark, folder))


def home_away_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's win rate in its listed home cities and elsewhere."""
    return teams.home_away_by_city(Scorebook.open(spark, folder))


def home_away_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's win rate at its most frequent venue, away and at neutral venues."""
    return teams.home_away_by_venue(Scorebook.open(spark, folder))


def team_best_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Find each team's best venue by win rate, subject to a minimum match count."""
    return teams.team_best_venue(Scorebook.open(spark, folder))


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams across leagues by a Bradley-Terry strength fitted to their decided matches."""
    return ratings.team_strength_ratings(Scorebook.open(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's all-time record against each opponent it has played. Each pair appears in both orders."""
    return rivalries.head_to_head(Scorebook.open(spark, folder))


def one_team_vs_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compute win rates against every team for the team with the most matches, using zero for unplayed pairs."""
    return rivalries.one_team_vs_all(Scorebook.open(spark, folder))


def match_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List every match in the store with its delivery count, runs and a home flag for each team."""
    return teams.match_ledger(Scorebook.open(spark, folder))


def team_vs_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full team-by-team win rate matrix, using zero for unplayed pairs."""
    return rivalries.team_vs_all(Scorebook.open(spark, folder))


def rivalry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each rivalry: wins, first-innings scores, toss advantage and each team's biggest wins."""
    return rivalries.rivalry_summary(Scorebook.open(spark, folder))


def rivalry_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each rivalry's results by non-null venue. 'No Result' is treated as a separate winner value."""
    return rivalries.rivalry_venues(Scorebook.open(spark, folder))


def rivalry_recent_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """List each rivalry's latest matches and the current streak within them. Null dates sort as most recent."""
    return rivalries.rivalry_recent_meetings(Scorebook.open(spark, folder))


def season_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute key totals and scoring trends by season, with a grand total under 'All'."""
    return seasons.season_overview(Scorebook.open(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    """Count team titles by season and overall. If the data has no flagged finals, use each season's last match."""
    return seasons.season_champions(Scorebook.open(spark, folder))


def selector_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List the season, team, venue, batsman and bowler filter options, each numbered in name order."""
    return seasons.selector_lists(Scorebook.open(spark, folder))


def all_time_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """List the highest run scorers, with the team they scored most for, and the highest wicket takers."""
    return leaders.all_time_leaders(Scorebook.open(spark, folder))


def phase_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute batting strike rate and bowling economy by phase for the highest-volume players, defaulting to 0."""
    return leaders.phase_heatmaps(Scorebook.open(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the stored tables: shape, date range, distinct teams and players, and columns with the most nulls."""
    return quality.data_quality_report(Scorebook.open(spark, folder))


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate deliveries, rows that are inconsistent internally or with their match, and orphaned rows."""
    return audit.store_audit(Scorebook.open(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of players and batsman-bowler matchups by season and for 'All', in one pass."""
    return estimates.approx_distinct_players(Scorebook.open(spark, folder))


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each season's median and upper score percentiles, with a relative rank error of at most 1 / accuracy."""
    return estimates.approx_score_percentiles(Scorebook.open(spark, folder))


def headline_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three insights: fielding first in recent years, winners' powerplay lead, the most one-sided rivalry."""
    return insights.headline_insights(Scorebook.open(spark, folder))


def tenure_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare score variability between experienced batsmen and all others."""
    return insights.tenure_variance(Scorebook.open(spark, folder))


def death_economy_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the increase in win rate when a team's death-over economy is below the threshold."""
    return insights.death_economy_effect(Scorebook.open(spark, folder))


def highest_scoring_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Find the regularly used venue with the highest mean first-innings score."""
    return insights.highest_scoring_venue(Scorebook.open(spark, folder))


def biggest_upset(spark: SparkSession, folder: str) -> DataFrame:
    """Find the match whose winner had the worst season record compared with the loser's."""
    return insights.biggest_upset(Scorebook.open(spark, folder))


def win_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the win model's per-innings features (powerplay, toss, batting order and venue) and win label."""
    return features.win_model_features(Scorebook.open(spark, folder))


def win_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the win model's standardised coefficients and its evaluation metrics on held-out innings."""
    return win.win_factors(Scorebook.open(spark, folder))


def win_model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the win model's calibration by comparing predicted and actual wins on held-out innings."""
    return win.win_model_calibration(Scorebook.open(spark, folder))


def score_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score predictor's per-innings features (state after ten overs and venue) and final score label."""
    return features.score_model_features(Scorebook.open(spark, folder))


def batting_style_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for each experienced batsman: mean score, strike rate, dot ball share and boundary share."""
    return features.batting_style_features(Scorebook.open(spark, folder))


def batting_style_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batting style's centroid on the original scale, with the medians of all clustered batsmen."""
    return styles.batting_style_centres(Scorebook.open(spark, folder))


def batting_style_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Build scatter data of mean score vs. strike rate for both batting styles, with medians; label the top scorers."""
    return styles.batting_style_scatter(Scorebook.open(spark, folder))
