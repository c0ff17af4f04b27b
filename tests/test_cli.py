from pathlib import Path

import pytest

from creaseline.cli import JOBS, main
from creaseline.plans.catalog import ANALYSES

pytestmark = pytest.mark.usefixtures("spark")


def test_all_analyses_are_listed_by_topic(capsys):
    assert main(["list"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= {"batting", "bowling", "team", *ANALYSES}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_every_command_has_a_help_page():
    for command in (
        ["run"],
        *(["run", name] for name in ANALYSES),
        *([job.__name__] for job in JOBS),
    ):
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])


def test_every_job_and_analysis_is_documented():
    repo_root = Path(__file__).parents[1]
    readme, analyses_doc = (
        (repo_root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/analyses.md")
    )
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in readme] == []
    assert [
        name
        for name, analysis in ANALYSES.items()
        if f"| `{name}` | {analysis.purpose} |" not in analyses_doc
    ] == []


def test_analysis_runs_on_rebuilt_store(awkward, tmp_path, capsys):
    assert main(["rebuild_store", awkward, str(tmp_path), "--derive-extras"]) == 0
    assert "skipped_lines" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "all_time_leaders",
                str(tmp_path),
                "--top-n",
                "2",
                "--season",
                "2015",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("|runs ") == 2


def test_wide_option_pivots_result(awkward, capsys):
    assert main(["run", "head_to_head", awkward, "--wide"]) == 0
    header = capsys.readouterr().out.splitlines()[1]
    columns = [name.strip() for name in header.strip("|").split("|")]
    assert columns == ["team_a", "Foxes", "Owls", "Yaks XI", "owls", "Élans"]


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    assert main(["run", "upsets", str(tmp_path)]) == 1
    assert "has no table cricket_matches" in capsys.readouterr().err


def test_about_option_filters_result_to_team_pair(awkward, capsys):
    assert main(["run", "rivalry_summary", awkward, "--about", "Owls", "Foxes"]) == 0
    rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ][1:]
    assert [[cell.strip() for cell in row.split("|")[1:3]] for row in rows] == [
        ["Foxes", "Owls"]
    ]


def test_invalid_sql_exits_with_error_message(awkward, capsys):
    assert main(["query_store", awkward, "SELECT nothing FROM matches"]) == 1
    assert "`nothing` cannot be resolved" in capsys.readouterr().err
