"""CLI tests that run the nightly job as a scheduler would, from synthetic extracts to validated marts."""

import pytest

from dealhouse import cli
from dealhouse.models import marts
from dealhouse.sources.objects import ACCOUNTS, OPPORTUNITIES
from dealhouse.sources.warehouse import AUDIT, HISTORY, MARTS, Warehouse
from tests.support import build_extract_body, rows_of

DEAL = {
    "Id": "d",
    "AccountId": "a",
    "Amount": 80,
    "Probability": 50,
    "CloseDate": "2025-05-05",
    "IsClosed": False,
}


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    (inbox_dir / "accounts.json").write_text(
        build_extract_body({"Id": "a", "Name": "Acme"})
    )
    (inbox_dir / "opportunities.json").write_text(build_extract_body(DEAL))
    return inbox_dir


def test_refresh_succeeds_on_retry_and_reports_bad_data(
    spark, warehouse, inbox, tmp_path, monkeypatch
):
    refresh_args = ["refresh", warehouse.root, str(inbox), "--as-of", "2025-07-01"]
    facts = warehouse.table(MARTS, "fct_opportunities")
    report = warehouse.table(AUDIT, "check_report")

    with monkeypatch.context() as patch:
        patch.setattr(marts, "deal_facts", lambda deals: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cli.main(refresh_args)
    assert not facts.exists() and not report.exists()

    assert cli.main(refresh_args) == 0
    assert rows_of(report.read(), "count(*)", "count_if(passed)") == [(63, 63)]
    assert (
        cli.main(
            [
                "query",
                "deals_by_quarter",
                warehouse.root,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    quarterly_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows_of(
        quarterly_df, "year_quarter", "total_opportunities", "total_expected_revenue"
    ) == [("2025-2", 1, 40)]

    (inbox / "opportunities.json").write_text(build_extract_body(DEAL | {"Amount": -1}))
    assert cli.main(refresh_args) == cli.BAD_DATA
    assert rows_of(report.read().filter("NOT passed"), "check_name") == [
        ("negative_amount",)
    ]
    assert rows_of(facts.read(), "amount") == [(-1,)]


def test_strict_load_fails_and_logs_unreadable_file(spark, warehouse, inbox, caplog):
    (inbox / "users.json").write_text("<html>made-up error page</html>")
    assert cli.main(["load", warehouse.root, str(inbox), "--strict"]) == cli.BAD_DATA
    assert "users.json" in caplog.text and "unreadable" in caplog.text


def test_tables_replicate_between_warehouses(spark, warehouse, inbox, tmp_path):
    clone_dir, replica_dir, export_dir = (
        str(tmp_path / name) for name in ("clone", "copy", "exported")
    )
    for command in (
        ["load", warehouse.root, str(inbox)],
        ["clone", clone_dir, warehouse.root],
        ["export", clone_dir, "opportunities", export_dir],
        ["follow", replica_dir, export_dir, "opportunities"],
    ):
        assert cli.main(command) == 0
    assert rows_of(
        Warehouse(spark, replica_dir).raw(OPPORTUNITIES).read(), "id", "amount"
    ) == [("d", 80)]


def test_snapshots_track_history_across_loads(spark, warehouse, tmp_path, capsys):
    inbox = tmp_path / "deliveries"
    inbox.mkdir()
    for month, industry in (("01", "Media"), ("02", "Energy")):
        account = {
            "Id": "a",
            "Industry": industry,
            "LastModifiedDate": f"2025-{month}-01T00:00:00",
        }
        (inbox / "accounts.json").write_text(build_extract_body(account))
        assert (
            cli.main(["load", warehouse.root, str(inbox)])
            == cli.main(["snapshot", warehouse.root])
            == 0
        )
    history_df = warehouse.table(HISTORY, "accounts").read()
    assert rows_of(history_df, "month(valid_from)", "industry", "is_current") == [
        (1, "Media", False),
        (2, "Energy", True),
    ]

    cli.main(["unused", warehouse.root])
    raw_table = warehouse.raw(ACCOUNTS)
    unused_dirs = capsys.readouterr().out.splitlines()
    (first_month_dir,) = raw_table.version(2).folders
    assert [path for path in unused_dirs if path.startswith(raw_table.path)] == [
        first_month_dir.rpartition("/")[0]
    ]


def test_building_views_does_not_materialize_tables(spark, warehouse):
    assert (
        cli.main(["init", warehouse.root])
        == cli.main(["build", warehouse.root, "--layer", "staging"])
        == 0
    )
    assert {layer for layer, _ in warehouse.stored_tables()} == {"raw"}
    assert spark.table("stg_leads").isEmpty()


def test_lookup_table_can_be_previewed_only_after_loading(
    spark, warehouse, tmp_path, capsys
):
    (tmp_path / "regions.csv").write_text("code,name\n007,North\n")
    preview_args = ["preview", warehouse.root, "regions"]
    assert cli.main(preview_args) == cli.BAD_USAGE
    assert (
        cli.main(
            [
                "load-csv",
                warehouse.root,
                "regions",
                str(tmp_path / "regions.csv"),
                "--type=code=string",
            ]
        )
        == 0
    )
    assert cli.main(preview_args) == 0
    assert "007|North" in capsys.readouterr().out


def test_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)
