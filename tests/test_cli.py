"""End-to-end tests for the CLI."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import tierflow
from tests import samples
from tests.samples import (
    create_silver_df,
    make_silver_row,
    make_export_csv,
    timestamp_at_hour,
    make_bronze_row,
)
from tests.support import row_multiset, values
from tierflow import cli
from tierflow.catalog import QUERIES
from tierflow.commands import COMMANDS
from tierflow.errors import VerificationError
from tierflow.plans.silver.rebuild import write_silver
from tierflow.sources.tables import read_table

PROJECT_ROOT = Path(tierflow.__file__).parent.parent


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, replacing @ with `tmp_path`, and returns its stdout."""

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name))


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    rows = [
        make_bronze_row(1, "A", status="Pending"),
        make_bronze_row(2, "B", date="02-02-24"),
        make_bronze_row(3, "C", qty="x"),
    ]
    (folder / "first.csv").write_text(make_export_csv(rows))
    return folder


def test_two_loads_with_time_travel_and_table_maintenance(run, stored, landing):
    run("check-storage --root @")
    run("run --root @")
    assert "first.csv" in run("inspect --bronze @/bronze")

    (landing / "second.csv").write_text(
        make_export_csv([make_bronze_row(4, "A", amount="50")])
    )
    run(
        "ingest --landing @/landing --bronze @/bronze --checkpoint @/checkpoints/bronze"
    )
    run("screen --bronze @/bronze --accepted @/accepted --quarantine @/quarantine")
    run("rebuild --bronze @/accepted --silver @/silver")
    run(
        "aggregate --silver @/silver --gold @/gold --tables category_revenue b2b_summary"
    )
    run("refresh --silver @/silver --gold @/gold")

    assert values(stored("gold/category_revenue"), "total_revenue") == [150.0]
    assert values(stored("gold/daily_revenue"), "total_revenue") == [50.0, 100.0]
    changes = run("diff --silver @/silver --old 0 --new 1")
    assert "updated" in changes and "deleted" in changes
    assert "Pending" in run("show --table @/silver --version 0")
    assert "Pending" not in run("show --table @/silver --at 2999-01-01")

    run("restore --table @/silver --version 0")
    run("compact --table @/silver")
    assert "restore 0" in run("history --table @/silver")
    assert "category_label=Tunic" in run("expired --table @/silver --keep-versions 1")


def test_withdraw_file_then_report_and_share_silver(
    spark, run, stored, landing, tmp_path
):
    (landing / "faulty.csv").write_text(
        make_export_csv(
            [make_bronze_row(4, "A", amount="9000"), make_bronze_row(5, "D")]
        )
    )
    run("run --root @ --by-header")
    changes = run(
        "withdraw --bronze @/bronze --silver @/silver --gold @/gold --files faulty.csv"
    )
    run("report --silver @/silver --output @/reports --names amount_center")
    run("share --silver @/silver --output @/open --file-format orc")

    assert "reverted" in changes and "removed" in changes
    assert values(stored("gold/category_revenue"), "total_revenue") == [300.0]
    assert values(stored("reports/amount_center"), "line_count") == [3]
    assert values(spark.read.orc(str(tmp_path / "open/silver")), "index") == [1, 2, 3]


def test_audit_split_and_ingest_export(run, stored, landing):
    assert "300.0" in run("audit --export @/landing/first.csv --reports @/audit")
    assert "sales_02_02_24.csv" in run(
        "split --export @/landing/first.csv --output @/daily"
    )

    run("validate --landing @/daily")
    run(
        "ingest --landing @/daily --bronze @/bronze --checkpoint @/checkpoints/bronze --check-headers"
    )
    run("run --root @ --landing @/daily --stages bronze")
    assert row_multiset(stored("bronze"), "source_file", "qty") == Counter(
        [
            ("sales_02_01_24.csv", "1"),
            ("sales_02_02_24.csv", "1"),
            ("sales_02_01_24.csv", "x"),
        ]
    )


def test_validation_fails_on_unexpected_schema(run, landing):
    (landing / "foreign.csv").write_text("a,b\n1,2\n")
    with pytest.raises(VerificationError, match="1 files"):
        run("validate --landing @/landing")


def test_header_check_fails_ingestion_until_column_order_is_fixed(run, stored, landing):
    command = "ingest --landing @/landing --bronze @/bronze --checkpoint @/checkpoint --check-headers"
    valid_csv = make_export_csv([make_bronze_row(4)])
    (landing / "second.csv").write_text(
        valid_csv.replace("currency,Amount", "Amount,currency")
    )
    with pytest.raises(StreamingQueryException, match="second.csv"):
        run(command)

    (landing / "second.csv").write_text(valid_csv)
    run(command)
    assert values(stored("bronze"), "index") == [1, 2, 3, 4]


def test_streams_consume_replayed_bronze_table(run, stored, landing, tmp_path):
    lines = (landing / "first.csv").read_text().splitlines()
    archive = [
        {
            "file_name": "old.csv",
            "line_no": line_no,
            "landed_at": timestamp_at_hour(0),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]
    pq.write_table(
        samples.table(archive, samples.LANDING_ARROW_SCHEMA),
        tmp_path / "archive.parquet",
    )

    assert "2024-02-01" in run("replay --archive @/archive.parquet --root @/root")
    run("stream-silver --bronze @/root/bronze --silver @/silver --checkpoint @/1")
    run("stream-new-lines --bronze @/root/bronze --table @/new --checkpoint @/2")
    run("stream-quality --bronze @/root/bronze --table @/quality --checkpoint @/3")
    run("stream-alerts --bronze @/root/bronze --folder @/unshipped --checkpoint @/4")

    assert (
        values(stored("silver"), "order_id")
        == values(stored("new"), "order_id")
        == ["A", "B", "C"]
    )
    assert values(stored("quality"), "row_count") == [3, 3, 3]
    assert stored("unshipped/alerts").isEmpty()


def test_clean_updates_are_merged_and_streamed(spark, run, stored, tmp_path):
    write_silver(
        create_silver_df(spark, [make_silver_row(0, "TEST"), make_silver_row(1, "A")]),
        str(tmp_path / "silver"),
    )
    create_silver_df(spark, [make_silver_row(2, "B")]).write.parquet(
        str(tmp_path / "batch")
    )
    create_silver_df(spark, [make_silver_row(3, "C")]).write.parquet(
        str(tmp_path / "feed")
    )

    run("merge --silver @/silver --updates @/batch")
    run("delete --silver @/silver --where order_id='TEST'")
    run(
        "stream-corrections --updates @/feed --silver @/silver --table @/status --checkpoint @/1"
    )
    run("stream-revenue --lines @/feed --table @/daily --checkpoint @/2")

    assert values(stored("status"), "unique_orders") == [3]
    assert values(stored("daily"), "total_revenue") == [100.0]


def test_query_writes_result_to_output(run, stored, awkward_dir):
    run(f"query --name top_states --data-dir {awkward_dir} --output @/result")
    assert values(stored("result"), "position") == list(range(1, 16))


def test_failure_exits_with_nonzero_status():
    args = [
        "--conf",
        "spark.master=local[1]",
        "history",
        "--table",
        "unknown-scheme://table",
    ]
    process = subprocess.run(
        [sys.executable, "-m", "tierflow", *args],
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "unknown-scheme" in process.stderr


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.splitlines()[0]}" in help_text
        for name, query in QUERIES.items()
    )


def test_docs_list_every_command_and_query():
    readme, guide = (
        (PROJECT_ROOT / name).read_text() for name in ("README.md", "docs/queries.md")
    )
    commands = [command.__name__.replace("_", "-") for command in COMMANDS]
    assert [name for name in (*commands, *QUERIES) if f"`{name}`" not in readme] == []
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
