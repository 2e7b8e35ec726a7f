import pytest

from tempora.__main__ import jobs, main
from tempora.session import new_location


def test_every_job_is_listed_and_one_runs_to_a_new_table(spark, sf01, capsys):
    assert len(jobs()) >= 60
    assert main(["--list"]) == 0
    assert "login_sessions:" in capsys.readouterr().out
    out = new_location(spark, "cli_result")
    assert main(["revenue_day_ranks", sf01, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf01}/daily_revenue.parquet").count()


def test_a_repeated_run_adds_nothing_to_its_stored_log(spark, odd_dir):
    log, results = new_location(spark, "cli_log"), [new_location(spark, "cli_result") for _ in range(2)]
    sizes = []
    for out in results:
        assert main(["ingest_event_polls", odd_dir, out, f"log_path={log}", "loads=1"]) == 0
        sizes.append(spark.read.parquet(log).count())
    assert sizes[0] == sizes[1] == spark.read.parquet(results[1]).count()
    with pytest.raises(SystemExit):
        main(["ingest_event_polls", odd_dir, results[0], "nothing=1"])
