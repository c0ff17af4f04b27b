"""Names and schemas of the tables that the library reads."""

from __future__ import annotations

MATCHES = "cricket_matches"
DELIVERIES = "deliveries"
RAW_MATCHES = "raw_matches"
RAW_DELIVERIES = "raw_deliveries"
SOURCE_FILES = "source_files"
BALL_FEED = "ball_feed"
FIXTURES = "upcoming_fixtures"
TEAM_ALIASES = "team_aliases"
HOME_CITIES = "team_home_cities"

SCHEMAS = {
    MATCHES: """
        match_id BIGINT, season STRING, match_date DATE, team1 STRING, team2 STRING, venue STRING, city STRING,
        toss_winner STRING, toss_decision STRING, winner STRING, result_type STRING, result_margin INT,
        player_of_match STRING, umpire1 STRING, umpire2 STRING, neutral_venue INT, match_type STRING
    """,
    DELIVERIES: """
        match_id BIGINT, inning INT, over_number INT, ball INT, batting_team STRING, bowling_team STRING,
        batsman STRING, non_striker STRING, bowler STRING, batsman_runs INT, extra_runs INT, total_runs INT,
        wide_runs INT, noball_runs INT, bye_runs INT, legbye_runs INT, penalty_runs INT,
        is_wicket INT, dismissal_kind STRING, player_dismissed STRING, fielder STRING,
        season STRING, venue STRING, match_winner STRING, batsman_hand STRING
    """,
    # Raw records, using the store's column names. Only the match id is required in an input.
    RAW_MATCHES: """
        line_id BIGINT, match_id BIGINT, season STRING, match_date STRING, team1 STRING, team2 STRING, venue STRING,
        city STRING, toss_winner STRING, toss_decision STRING, winner STRING, result_type STRING, result_margin STRING,
        player_of_match STRING, umpire1 STRING, umpire2 STRING, neutral_venue STRING, match_type STRING, stage STRING
    """,
    RAW_DELIVERIES: """
        line_id BIGINT, match_id BIGINT, inning STRING, over_number STRING, ball STRING,
        batting_team STRING, bowling_team STRING, batsman STRING, non_striker STRING, bowler STRING,
        batsman_runs STRING, extra_runs STRING, total_runs STRING,
        wide_runs STRING, noball_runs STRING, bye_runs STRING, legbye_runs STRING, penalty_runs STRING,
        extra_type STRING, is_wicket STRING, dismissal_kind STRING, player_dismissed STRING, fielder STRING,
        batsman_hand STRING
    """,
    SOURCE_FILES: "file_id BIGINT, file_name STRING, file_kind STRING, received_at TIMESTAMP, csv_text STRING",
    BALL_FEED: """
        event_id BIGINT, match_id BIGINT, inning INT, over_number INT, ball INT, voided BOOLEAN,
        bowled_at TIMESTAMP, sent_at TIMESTAMP, batting_team STRING, batsman STRING, bowler STRING,
        batsman_runs INT, total_runs INT, wide_runs INT, noball_runs INT,
        is_wicket INT, dismissal_kind STRING, player_dismissed STRING
    """,
    FIXTURES: "fixture_id BIGINT, team_a STRING, team_b STRING, venue STRING, toss_winner STRING, toss_decision STRING",
    TEAM_ALIASES: "alias_name STRING, team STRING",
    HOME_CITIES: "team STRING, city STRING",
}

# The only optional column in the deliveries table; not every source provides it.
BATSMAN_HAND = "batsman_hand"

MATCH_TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
BALL_TEAM_COLUMNS = ("batting_team", "bowling_team")
PLAYER_COLUMNS = ("batsman", "non_striker", "bowler", "player_dismissed", "fielder")

# Canonical header names for scorer files, each mapped to its aliases in order of preference.
ID_SYNONYMS = {"match_id": ("id",)}
MATCH_SYNONYMS = {
    **ID_SYNONYMS,
    "date": ("start_date",),
    "season": ("season_year", "year"),
}
BALL_SYNONYMS = {
    **ID_SYNONYMS,
    "batsman": ("batter", "striker"),
    "ball": ("ball_number",),
    "batsman_runs": ("runs_off_bat",),
    "player_dismissed": ("wicket_player_dismissed",),
    "dismissal_kind": ("wicket_type",),
}

# The store's column names, where they differ from the header names.
MATCH_STORE_NAMES = {
    "match_date": ("date",),
    "result_type": ("result",),
    "match_type": ("stage",),
}
BALL_STORE_NAMES = {
    "over_number": ("over",),
    "bowling_team": ("fielding_team",),
    "extra_type": ("extras_type",),
}


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to their types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def column_names(table: str, type_filter: str | None = None) -> list[str]:
    """Return a table's column names in schema order, optionally filtered by type."""
    return [
        name
        for name, data_type in get_column_types(table).items()
        if type_filter in (None, data_type)
    ]
