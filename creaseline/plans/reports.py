"""The analyses included in each report."""

BATTING_REPORT = (
    "season_top_scorer",
    "batting_consistency",
    "strike_rate_by_phase",
    "boundary_analysis",
    "batsman_vs_team",
    "opening_partnerships",
    "first_wicket_impact",
    "runs_after_dot_streak",
    "score_brackets",
    "dismissal_breakdown",
    "career_trajectory",
    "top_matchup_strike_rate",
)

BOWLING_REPORT = (
    "season_top_wicket_taker",
    "economy_by_phase",
    "dot_ball_pressure",
    "death_specialists",
    "bowler_vs_hand",
    "dot_group_before_wicket",
    "bowling_discipline",
    "wicket_timing",
    "expensive_overs",
    "powerplay_vs_death",
    "wicket_kinds",
)

TEAM_REPORT = (
    "toss_role_win_rate",
    "powerplay_by_outcome",
    "venue_analysis",
    "top_partnerships",
    "win_rate_by_required_rate",
    "team_season_change",
    "chase_by_target",
    "toss_field_trend",
    "run_rate_by_over",
    "upsets",
    "head_to_head",
    "clutch_chases",
    "home_away_by_city",
)

ADVANCED_SECTIONS = {
    "batting": (
        "batting_style_clusters",
        "career_trajectory",
        "experience_curve",
        "opening_partnerships",
        "first_wicket_impact",
    ),
    "bowling": (
        "top_matchup_economy",
        "dots_before_wicket",
        "wicket_timing_matrix",
        "bowling_discipline",
    ),
    "team": (
        "win_probability_model",
        "win_factors",
        "score_predictor",
        "rolling_form",
        "home_away_by_venue",
        "chase_by_target",
        "rivalry_summary",
        "rivalry_venues",
        "rivalry_recent_meetings",
    ),
}

CHART_TABLES = (
    "all_time_leaders",
    "phase_heatmaps",
    "toss_decision_win_rate",
    "venue_analysis",
    "season_overview",
    "season_champions",
    "batting_consistency",
    "death_specialists",
    "batting_style_clusters",
    "top_matchup_economy",
    "chase_by_target",
    "toss_field_trend",
    "run_rate_by_over",
    "win_factors",
    "score_predictor",
    "batting_radar",
    "wicket_type_shares",
    "head_to_head",
)

DASHBOARD_PAGES = {
    "overview": ("selector_lists", "season_overview", "season_champions"),
    "batting": ("batsman_profile", "innings_run_histogram"),
    "bowling": ("bowler_profile", "wicket_kinds"),
    "team": (
        "toss_decision_win_rate",
        "home_away_by_city",
        "head_to_head",
        "team_best_venue",
    ),
    "comparison": (
        "batting_summary",
        "bowling_summary",
        "batting_radar",
        "batsman_head_to_head",
        "career_trajectory",
    ),
    "rivalry": ("rivalry_summary", "rivalry_venues", "rivalry_recent_meetings"),
}
