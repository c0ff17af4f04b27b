"""Generate random tables with frequent edge cases: nulls, duplicates, ties, negative runs and out-of-range overs.

All names and values are synthetic test data, and the text is intentionally malformed.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import write_tables

TEAMS = ["Owls", "Foxes", "Élans", "owls", "Yaks XI"]
PLAYERS = ["Ash", "Bo", "Cy O'Neil", "Éda", "ash", ' Dee, "Jr" ', ""]
VENUES = ["Oval", "Park, Town", "oval", 'The "Kiln"']
SEASONS = ["2014/15", "2015", "2016", "2017", "2021/22", "2023", "20x4"]
DISMISSAL_KINDS = [
    "caught",
    "bowled",
    "caught and bowled",
    "LBW",
    "run out",
    "Run Out",
    "run out ",
    "stumped",
    "retired hurt",
]
EXTRAS = ["wide_runs", "noball_runs", "bye_runs", "legbye_runs", "penalty_runs"]
RAW_NUMBERS = [
    "0",
    "1",
    "1",
    "2",
    " 4 ",
    "6.0",
    "-1",
    "007",
    "4.5",
    "+1",
    "1e1",
    "x",
    "",
    "1234567890",
    "\t1",
    "٣",
]
RAW_TEAM_NAMES = [
    "Owls",
    " OWLS",
    "old  owls",
    "Old\u00a0Owls\t",
    "foxes",
    "Yaks\u2003XI",
    "ÉLANS",
    " ",
]
RAW_PLAYER_NAMES = [
    "AB de Wet",
    "a.b. o'neil",
    " éda\tšmit-øst ",
    "CY  LONG",
    "x2y",
    "123",
    "Ash\u00a0",
    "de wet",
    " ",
]
ALIASES = {"owls": "Owls", "old owls": "Owls", "élans": "Élans"}
TEAM_HOME_CITIES = [("Owls", "Aton"), ("Owls", "Beeton"), ("Foxes", "Aton")]
START = datetime(2025, 4, 1, 22, 30, tzinfo=timezone.utc)


class RandomDataGenerator(random.Random):
    def maybe(self, values, null_rate=0.08):
        return None if self.random() < null_rate else self.choice(values)

    def mostly(self, default, alternatives):
        return default if self.random() < 0.94 else self.choice(alternatives)

    def with_copies(self, rows):
        duplicated_rows = [
            row for row in rows for _ in range(self.choice([1, 1, 1, 1, 2, 3, 4]))
        ]
        self.shuffle(duplicated_rows)
        return duplicated_rows


def _generate_match(rng, match_id):
    teams = [rng.maybe(TEAMS), rng.maybe(TEAMS)]
    return {
        "match_id": match_id,
        "season": rng.maybe(SEASONS),
        "match_date": rng.maybe([date(2020, 1, day) for day in range(1, 6)]),
        "team1": teams[0],
        "team2": teams[1],
        "venue": rng.maybe(VENUES),
        "city": rng.maybe(["Aton", "Beeton", "Ceeton"]),
        "toss_winner": rng.mostly(rng.choice(teams), TEAMS),
        "toss_decision": rng.maybe(["bat", "field", "field", "Field", "BAT", "field "]),
        "winner": rng.mostly(rng.choice(teams), TEAMS) or "No Result",
        "result_margin": rng.maybe(range(60)),
        "neutral_venue": rng.maybe([0, 0, 1]),
        "match_type": rng.maybe(["League", "League", "Final", "FINAL", "final "]),
    }


def _generate_balls(rng, match):
    teams = [match["team1"], match["team2"]]
    for inning in rng.choice(
        [(1, 2), (1, 2), (1, 2), (1, 2, 3, 4), (1,), (2,), (0, 1, 2)]
    ):
        for over in rng.sample(range(22), rng.choice([1, 8, 14, 22])):
            bowler = rng.maybe(PLAYERS[:3])
            batters = rng.sample(PLAYERS[:2] if over < 3 else PLAYERS, 2)
            for ball_number in rng.choices(range(9), k=4):
                runs = rng.choice([0, 0, 0, 0, 1, 1, 2, 4, 6, -1])
                wicket = rng.maybe([0] * 7 + [1, 2], 0.02)
                extras = {name: rng.mostly(0, [1, 4]) for name in EXTRAS}
                yield {
                    "match_id": match["match_id"],
                    "inning": inning,
                    "over_number": over,
                    "ball": ball_number,
                    "batting_team": rng.mostly(teams[inning % 2], [None, *teams]),
                    "bowling_team": rng.mostly(teams[1 - inning % 2], [None, *teams]),
                    "batsman": rng.mostly(
                        batters[0], [None, f"Guest {rng.randrange(300)}"]
                    ),
                    "non_striker": rng.mostly(batters[1], [None, batters[0]]),
                    "bowler": rng.mostly(bowler, [f"Guest {rng.randrange(300)}"]),
                    "batsman_runs": runs,
                    "extra_runs": sum(extras.values()),
                    "total_runs": rng.mostly(runs + sum(extras.values()), [0]),
                    **extras,
                    "is_wicket": wicket,
                    "dismissal_kind": (
                        rng.maybe(DISMISSAL_KINDS)
                        if wicket
                        else rng.mostly(None, DISMISSAL_KINDS)
                    ),
                    "player_dismissed": (
                        rng.maybe(batters)
                        if wicket
                        else rng.mostly(None, ["Twelfth Man"])
                    ),
                    "fielder": rng.mostly(None, PLAYERS),
                    "season": rng.mostly(match["season"], [None, "2030", *SEASONS]),
                    "venue": match["venue"],
                    "match_winner": rng.mostly(
                        match["winner"], [match["winner"]] * 4 + TEAMS
                    ),
                    "batsman_hand": rng.maybe(["left", "right"]),
                }


def _generate_raw_match(rng, line_id):
    teams = {
        name: rng.maybe(RAW_TEAM_NAMES)
        for name in ("team1", "team2", "toss_winner", "winner")
    }
    dates = [
        "2024-02-29",
        "2023-02-30",
        "2023-4-01",
        " 2023-04-01",
        "2022-12-31",
        "21/04/2024",
        "2023-04-01T10",
        "TBC",
    ]
    return {
        "line_id": line_id,
        "id": rng.maybe(range(110, 135)),
        "season_year": rng.maybe(SEASONS),
        "start_date": rng.maybe(dates),
        **teams,
        "venue": rng.maybe(VENUES),
        "toss_decision": rng.maybe(["bat", "Field"]),
        "result_margin": rng.maybe(RAW_NUMBERS),
        "player_of_match": rng.maybe(RAW_PLAYER_NAMES),
    }


def _generate_raw_ball(rng, line_id):
    return {
        "line_id": line_id,
        "id": rng.maybe(range(105, 140)),
        **{
            name: rng.maybe(RAW_NUMBERS)
            for name in ("inning", "ball_number", "runs_off_bat", "total_runs")
        },
        "over_number": rng.maybe(["0", "5", " 19", "x"]),
        **{
            name: rng.maybe(RAW_TEAM_NAMES) for name in ("batting_team", "bowling_team")
        },
        **{
            name: rng.maybe(RAW_PLAYER_NAMES)
            for name in ("striker", "non_striker", "bowler")
        },
        **{
            name: rng.maybe(RAW_PLAYER_NAMES, 0.8)
            for name in ("wicket_player_dismissed", "fielder")
        },
        "extras_type": rng.maybe(
            [
                "wides",
                " Wides ",
                "noballs",
                "nb",
                "BYES",
                "legbyes",
                "penalty",
                "\twides",
            ],
            0.4,
        ),
        "wicket_type": rng.maybe(DISMISSAL_KINDS, 0.8),
    }


def _generate_event(rng, event_id):
    bowled_at = START + timedelta(
        minutes=rng.randrange(200), days=rng.choice([0, 0, 9])
    )
    return {
        "event_id": event_id,
        "match_id": rng.choice([1, 2, 5000, -7, rng.randrange(10, 40)]),
        "inning": rng.choice([1, 2, 2, 3]),
        "over_number": rng.choice([1, 6, 7, 19, 20, 21]),
        "ball": rng.choice([1, 2]),
        "voided": rng.random() < 0.35,
        "bowled_at": bowled_at,
        "sent_at": bowled_at
        + timedelta(seconds=rng.choice([-5, 3, 600, 600.5, 90_000])),
        "batting_team": rng.maybe(TEAMS),
        **{name: rng.maybe(PLAYERS) for name in ("batsman", "bowler")},
        **{name: rng.maybe([0, 1, 4]) for name in ("batsman_runs", "total_runs")},
        **{
            name: rng.maybe([0, 0, 1], 0.3)
            for name in ("wide_runs", "noball_runs", "is_wicket")
        },
    }


def _generate_csv_text(rng, file_kind):
    id_values = {"id": ["7", " 8 ", "x", "12345678901"], "match id": ["1", "2.0", "?"]}
    if file_kind == "matches":
        dates = ["2024-02-29", "2023-02-30", "TBC"]
        col_values = {
            "date": dates,
            "start date": dates,
            "venue": VENUES,
            "neutral venue": RAW_NUMBERS,
        }
        col_values |= dict.fromkeys(["season", "season year", "year"], SEASONS)
        col_values |= dict.fromkeys(["team1", "team2", "winner"], RAW_TEAM_NAMES)
    else:
        numeric_cols = [
            "inning",
            "batsman runs",
            "runs off bat",
            "total runs",
            "is wicket",
            "extra runs",
        ]
        col_values = dict.fromkeys(numeric_cols, RAW_NUMBERS)
        col_values |= dict.fromkeys(
            ["over", "ball", "ball number"], ["0", "1", "2", "3", "4", "5", "-1"]
        )
        col_values |= dict.fromkeys(
            ["batsman", "batter", "striker", "bowler"], RAW_PLAYER_NAMES + PLAYERS
        )
        col_values |= dict.fromkeys(
            ["player dismissed", "wicket player dismissed", "wicket type"],
            ["Ash", "", "NA"],
        )
        col_values["extras type"] = rng.choice([["0", " 1 ", "2.5"], ["wides", "1"]])
    col_values |= id_values
    cols = rng.sample(sorted(col_values), rng.randrange(2, len(col_values)))
    header_variants = (
        [name.replace(" ", "_"), name.title(), f" {name.upper().replace(' ', '  ')} "]
        for name in cols
    )
    header = list(map(rng.choice, header_variants))
    records = [
        [rng.mostly(rng.choice(col_values[name]), ["", "NA"]) for name in cols]
        for _ in range(rng.randrange(6))
    ]
    ragged_rows = [
        rng.choice([record] * 5 + [record[:2], [*record, "spare"], []])
        for record in records
    ]
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
    )
    writer.writerows(
        [*rng.mostly([], [[[], []]]), header, *rng.with_copies(ragged_rows)]
    )
    return rng.mostly(
        rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_end)]),
        [None, "", line_end * 2],
    )


def _generate_source_file(rng, file_id):
    file_kind = rng.choice(["matches", "deliveries"])
    return {
        "file_id": file_id,
        "file_name": f"{rng.choice(['day', 'Day'])}{rng.randrange(40)}.csv",
        "file_kind": rng.mostly(file_kind, ["notes"]),
        "received_at": START + timedelta(hours=rng.randrange(3)),
        "csv_text": _generate_csv_text(rng, file_kind),
    }


def _generate_fixture(rng, fixture_id):
    teams = [rng.maybe([*TEAMS, "Newcomers"]), rng.maybe(TEAMS)]
    return {
        "fixture_id": fixture_id,
        "team_a": teams[0],
        "team_b": teams[1],
        "venue": rng.maybe([*VENUES, "New Ground"]),
        "toss_winner": rng.maybe([*teams, "Yaks XI"]),
        "toss_decision": rng.maybe(["bat", "field", "BAT"]),
    }


def write_edge_case_tables(folder, seed):
    rng = RandomDataGenerator(seed)
    matches = [_generate_match(rng, match_id) for match_id in range(120)]
    return write_tables(
        folder,
        cricket_matches=matches[5:],
        deliveries=rng.with_copies(
            ball for match in matches[:-5] for ball in _generate_balls(rng, match)
        ),
        raw_matches=[
            _generate_raw_match(rng, line_id) for line_id in rng.sample(range(500), 60)
        ],
        raw_deliveries=[
            _generate_raw_ball(rng, line_id)
            for line_id in rng.sample(range(5000), 1500)
        ],
        source_files=[
            _generate_source_file(rng, file_id)
            for file_id in rng.sample(range(1000), 200)
        ],
        ball_feed=rng.with_copies(
            _generate_event(rng, event_id) for event_id in range(400)
        ),
        upcoming_fixtures=[
            _generate_fixture(rng, fixture_id) for fixture_id in range(80)
        ],
        team_aliases=[
            {"alias_name": alias, "team": team} for alias, team in ALIASES.items()
        ],
        team_home_cities=[
            {"team": team, "city": city} for team, city in TEAM_HOME_CITIES
        ],
    )
