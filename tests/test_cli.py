"""End-to-end CLI tests, from synthetic customer data to target table maintenance."""

import pytest

from rowtide.cli import main


@pytest.fixture
def rowtide(spark, capsys):
    def run(command: str, *extra_args: str) -> str:
        main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run


def test_batch_commands_backfill_merge_expire_and_erase(
    spark, rowtide, awkward, folder
):
    log_args = f"--log-folder {folder}/log"
    changes_path = f"{awkward}/row_changes.parquet"
    target_args = f"--warehouse {folder}/warehouse --table shop.rebuilt"
    rowtide(f"publish {changes_path} --prefix shop {log_args}")
    rowtide(
        f"watch archive {folder}/archive --once --checkpoint {folder}/checkpoint {log_args}"
    )
    rowtide(f"setup {target_args}")

    row_counts = []
    for command in (
        f"backfill {folder}/archive 2024-01-01 2024-01-31",
        f"merge {folder}/archive",
        "expire 2024-01-15",
        f"erase {changes_path}",
    ):
        rowtide(f"{command} {target_args}")
        row_counts.append(spark.table("shop.rebuilt").count())
    after_backfill, after_merge, after_expire, after_erase = row_counts
    assert 0 < after_backfill < after_merge
    assert after_merge > after_expire > after_erase > 0


def test_runs_plan_by_name(spark, rowtide, awkward, folder):
    rowtide(f"run preview_table {awkward} --output {folder}")
    assert spark.read.parquet(str(folder)).count() == 20


def test_ingest_requires_brokers_or_log_folder(rowtide, folder, monkeypatch):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    with pytest.raises(SystemExit, match="--brokers or --log-folder"):
        rowtide(f"ingest --warehouse {folder} --checkpoint {folder}/checkpoint")
