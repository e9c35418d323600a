"""Test the CLI in-process using the shared Spark session."""

import uuid

import pytest

from martworks.cli import main
from martworks.plans.index import all_queries

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    main(["list"])
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "stg_nations",
            "--source",
            small_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 25


def test_build_writes_marts_to_target(small_dir, tmp_path, capsys):
    schema = f"test_{uuid.uuid4().hex}"
    main(
        ["build", "--source", small_dir, "--target", str(tmp_path), "--schema", schema]
    )
    assert "part_pricing_analysis" in capsys.readouterr().out
    assert list((tmp_path / "order_summary").rglob("*.parquet"))


def test_sql_binds_named_parameters(tmp_path, capsys):
    (tmp_path / "greet.sql").write_text("SELECT :greeting AS said")
    main(["sql", str(tmp_path), "--set", "greeting=a=b"])
    assert "a=b" in capsys.readouterr().out


def test_finalize_runs_reports_outcomes_and_unused_paths(small_dir, tmp_path, capsys):
    for _ in range(2):
        main(["finalize-runs", "--source", small_dir, "--state", str(tmp_path)])
        stdout = capsys.readouterr().out
        assert "published" in stdout
    assert f"unused\t{tmp_path}/shards" in stdout


def test_catalog_jobs_share_persisted_state(small_dir, tmp_path, capsys):
    catalog_args = ["--catalog", f"{tmp_path}/catalog"]
    root_args = ["--root", f"{tmp_path}/artifacts"]
    for job in ("load-catalog", "sync-catalog", "import-models"):
        main([job, *catalog_args, "--source", small_dir])
    main(["publish-artifacts", *root_args, "--source", small_dir])
    main(["import-artifacts", *catalog_args, *root_args])
    main(["reindex-catalog", *catalog_args])
    assert f"unused\t{tmp_path}/catalog/entries" in capsys.readouterr().out
    main(["search-catalog", *catalog_args, "price", "date"])
    assert len(capsys.readouterr().out.splitlines()) > 5


def test_stored_logs_can_be_compacted_and_inspected(small_dir, tmp_path, capsys):
    main(["aggregate-logs", small_dir, small_dir, "--target", str(tmp_path)])
    main(["compact-logs", "--target", str(tmp_path)])
    assert "merged\tlogs-2024.03.06" in capsys.readouterr().out
    main(["inspect-logs", "--target", str(tmp_path), "*.06", "--sample-size", "2"])
    assert capsys.readouterr().out.count("logs-2024.03.06") == 2


def test_expire_logs_lists_unused_directories_from_previous_run(
    small_dir, tmp_path, capsys
):
    main(["aggregate-logs", small_dir, "--target", str(tmp_path)])
    main(
        [
            "expire-logs",
            "--target",
            str(tmp_path),
            "--days",
            "1",
            "--as-of",
            "2024-02-24",
        ]
    )
    dropped_line, unused_line = capsys.readouterr().out.splitlines()
    assert dropped_line == "dropped\tlogs-2024.02.22"
    assert unused_line.startswith("unused\t") and unused_line.endswith(
        "logs-2024.02.22"
    )
