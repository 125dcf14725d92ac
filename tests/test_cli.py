import json

import pytest

from orderloom import cli
from orderloom.sources.tables import read_table
from tests.small_shop import write_exports

REPLAY = "orderloom.assistant.prompts:recorded_reply"


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args, exit_code=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([*args, *flags], spark) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_pipeline_runs_end_to_end_from_exports_to_reports(call, tmp_path):
    exports = write_exports(tmp_path / "exports", sellers=["s9,123456,far,SP"])
    folders = {"sources": tmp_path / "sources", "warehouse": tmp_path / "warehouse"}
    call("load", exports=exports, sources=folders["sources"], exit_code=1)
    assert "rows_rejected" in call(
        "load", "--lenient", exports=exports, sources=folders["sources"]
    )
    call("refresh", "--facts-by-month", **folders)
    assert "|unchanged|5" in call("merge-facts", since="2017-01-02", **folders)
    assert "|2017|1    |115.00 |2" in call(
        "report", "monthly_revenue", year=2017, warehouse=folders["warehouse"]
    )
    assert "|122.00" in call(
        "sql",
        "SELECT sum(price) FROM analytics.fact_orders",
        warehouse=folders["warehouse"],
    )
    assert "jardim" not in call(
        "report", "top_categories_by_revenue", k=1, warehouse=folders["warehouse"]
    )
    call("sql", "DROP VIEW fact_orders", warehouse=folders["warehouse"], exit_code=1)


def test_report_and_sql_commands_write_full_results(
    spark, call, sample_marts, tmp_path
):
    call(
        "sql",
        "SELECT order_id, order_id FROM fact_orders",
        warehouse=sample_marts,
        output=tmp_path,
    )
    result_df = read_table(spark, str(tmp_path), "query_result")
    facts_df = read_table(spark, sample_marts, "fact_orders")
    assert result_df.count() == facts_df.count() > cli.SHOWN_ROWS
    assert "3 rows stored" in call(
        "report", "top_sellers_by_revenue", k=3, warehouse=sample_marts, output=tmp_path
    )


def test_malformed_export_record_is_quarantined(call, tmp_path):
    exports = write_exports(tmp_path / "exports", sellers=["s9,cut off"])
    assert "too_few_fields" in call(
        "quarantine", "sellers", export=f"{exports}/sellers.csv", output=exports
    )


def test_failed_data_quality_check_exits_nonzero(call, tmp_path):
    exports = write_exports(
        tmp_path / "exports", orders=["o9,c1,lost,2017-01-05,,,,2017-01-09"]
    )
    assert "accepted_values" in call(
        "load-and-refresh", exports=exports, output=tmp_path, exit_code=1
    )


def test_assistant_commands_run_from_warehouse_catalog(
    call, tiny_folder, sample_marts, tmp_path
):
    assert "decimal(10,2)" in call(
        "document", warehouse=sample_marts, inputs=tiny_folder, index=tmp_path
    )
    assert "|fact_orders  |18" in call(
        "describe", warehouse=sample_marts, index=tmp_path
    )
    assert call("index", index=tmp_path).count("|384") == 6
    options = {
        "warehouse": sample_marts,
        "output": tmp_path / "out",
        "sql_model": REPLAY,
        "index": tmp_path,
    }
    assert "not_select" in call(
        "to-sql", inputs=tiny_folder, index=tmp_path, output=tmp_path, sql_model=REPLAY
    )
    assert "answered" in call("answer", inputs=tiny_folder, **options)
    assert "no_text" in call("ask", "A question that no log holds", **options)


def test_catalog_builds_from_metadata_files(call, tmp_path):
    node = {
        "resource_type": "model",
        "fqn": ["marts"],
        "name": "sales",
        "schema": "s",
        "columns": {"a": {}, "b": {}},
    }
    (tmp_path / "nodes.json").write_text(json.dumps({"nodes": {"1": node}}))
    metadata_paths = dict.fromkeys(("documented", "physical"), tmp_path / "nodes.json")
    assert "|sales     |2" in call("catalog", index=tmp_path, **metadata_paths)
