"""Small raw CSV inputs for tests. The data is synthetic and intentionally malformed."""

MATCHES_CSV = '''\
 ID ,Date,Team1,Team2,Winner,Venue,Result,Stage
1,2023-04-01,owls,Foxes,Foxes,Oval,runs,League
2,2024-05-02, OLD  OWLS ,Foxes,NA,"Park, ""North""",no result,Final
x,2024-05-03,Owls,Foxes,Owls,Oval,runs,League
1,2023-04-09,owls,Foxes,old owls,Oval,wickets,League
'''
DELIVERIES_CSV = """\
Match Id,Inning,Over,Ball,Batting Team,Fielding Team,Batter,Bowler,Batsman Runs,Total Runs,Extras Type,Player Dismissed
1,1,0,1,old owls,Foxes,a.b. o'neil,Zed,4.0,4,,NA
1,1,19,2,Owls,Foxes,A.B.  O'Neil,Zed,0,1,wides,a.b. o'neil
3,2,5,1,Foxes,Owls,AB de Wet,Zed,four, 2 ,byes,
,2,5,1,Foxes,Owls,Bo,Zed,1,1,,
"""
ALIASES_CSV = "alias_name,team\nowls,Owls\nold owls,Owls\n"


def write_csv_input(folder, matches=MATCHES_CSV, deliveries=DELIVERIES_CSV):
    folder.mkdir()
    csv_by_table = {
        "matches": matches,
        "deliveries": deliveries,
        "team_aliases": ALIASES_CSV,
    }
    for name, text in csv_by_table.items():
        if text is not None:
            (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)
