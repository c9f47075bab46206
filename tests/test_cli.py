from datetime import date
from pathlib import Path

import pytest

from queuelens.cli import main, parse_setting
from queuelens.plans.catalog import JOBS


def test_settings_are_cast_to_the_type_of_their_default():
    assert parse_setting("start_date=2025-06-01") == ("start_date", date(2025, 6, 1))
    assert parse_setting("retry_invalid_labels=False") == (
        "retry_invalid_labels",
        False,
    )
    assert parse_setting("label_budgets=10,20") == ("label_budgets", (10, 20))
    assert parse_setting("incomparable_teams=") == ("incomparable_teams", ())


def test_job_runs_with_setting_overrides_and_saves_result(
    spark, small_desk, tmp_path, capsys
):
    main(
        [
            "training_sample",
            "--data",
            small_desk,
            "--set",
            "training_size=3",
            "--save",
            str(tmp_path / "sample"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 3
    assert "sample_rank" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["clean_tickets"], "needs --output"),
        (["team_load", "--set", "hirez=3"], "unknown setting hirez"),
    ],
)
def test_invalid_arguments_print_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main([*arguments, "--data", "anywhere"])
    assert message in capsys.readouterr().err


def test_invalid_input_exits_with_message_instead_of_traceback(spark, tmp_path):
    with pytest.raises(SystemExit, match="team_load: .* holds neither tickets.parquet"):
        main(["team_load", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="recent_months must be at least 1"):
        main(["team_load", "--data", str(tmp_path), "--set", "recent_months=0"])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []
