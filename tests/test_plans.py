"""End-to-end tests for the pipelines that ingest JSON files and the CLI that runs them."""

import json
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, collect_rows, sql_rows
from tests.odd_shop import generate_edge_case_tables
from tillwise import cli, plain_sql
from tillwise.affinity.report import AFFINITY_CHART, BASELINE_TABLE
from tillwise.clickstream.cell_writer import SESSION_STORE_TABLE
from tillwise.clickstream.funnels import FUNNEL_CHART
from tillwise.clickstream.journeys import JOURNEYS_TABLE
from tillwise.customers.profiles import SEGMENT_CHART
from tillwise.functions.money import cast_decimals_to_double
from tillwise.jobs import JOBS, LOOKUPS
from tillwise.plans import lookups, rebuild
from tillwise.plans.batch_analysis import batch_analytics_run
from tillwise.plans.document_store import load_document_store
from tillwise.plans.rebuild import FUNNEL, STAGES, Stage, full_rebuild
from tillwise.sales.categories import DAILY_SALES, TREND_CHART
from tillwise.sales.regions import STATE_CHART, STATE_REVENUE
from tillwise.sources.delivery import PATTERNS, MalformedDeliveryError


def write_input_files(folder, tables: dict) -> str:
    folder.mkdir()
    for table, pattern in PATTERNS.items():
        num_parts = 3 if "*" in pattern else 1
        for part in range(num_parts):
            text = json.dumps(tables.get(table, [])[part::num_parts], indent=1)
            (folder / pattern.replace("*", str(2 * part))).write_text(text)
    return str(folder)


@pytest.fixture
def delivery_dir(tmp_path) -> str:
    input_dir = write_input_files(tmp_path / "delivery", generate_edge_case_tables())
    # This truncated file is synthetic test data.
    (tmp_path / "delivery" / "sessions_9.json").write_text(
        '[{"session_id": "lost", "user_id": "u1"}, {"sess'
    )
    return input_dir


def assert_stored(warehouse, data_dir, job_by_table: dict[str, str]):
    for table, job in job_by_table.items():
        assert_matches_sql(
            cast_decimals_to_double(warehouse.read(table)),
            data_dir,
            plain_sql.load_job_sql(job),
        )


def assert_lookups_work(spark, warehouse, data_dir):
    def query_expected(job: str, condition: str, columns: str = "*") -> list[tuple]:
        rows = sql_rows(
            data_dir,
            f"SELECT DISTINCT {columns} FROM ({plain_sql.load_job_sql(job)}) WHERE {condition}",
        )
        assert rows
        return rows

    def run_lookup(lookup, key: str, *columns: str) -> list[tuple]:
        return collect_rows(lookup(spark, warehouse.root, key), *columns)

    tags = query_expected(
        "load_customer_profiles", "user_id = 'ü'", "segmentation_tags"
    )
    assert run_lookup(lookups.look_up_profile, "ü", "segmentation_tags") == tags
    orders = query_expected("load_enriched_orders", "user_id = 'ü'", "transaction_id")
    assert run_lookup(lookups.look_up_orders, "ü", "transaction_id") == orders
    row_keys = query_expected("load_session_store", "row_key LIKE 'ü|%'", "row_key")
    assert run_lookup(lookups.look_up_sessions, "ü", "row_key") == row_keys
    assert run_lookup(lookups.look_up_product_metrics, "p|1") == query_expected(
        "load_product_metrics", "product_id = 'p|1'"
    )
    assert run_lookup(lookups.look_up_product_metrics, "p") == []
    ((order_id,),) = query_expected("journey_steps", "step = 3", "min(transaction_id)")
    assert run_lookup(lookups.look_up_journey, order_id) == query_expected(
        "journey_steps", f"transaction_id = '{order_id}'"
    )


def test_full_rebuild_matches_individual_jobs_and_overwrites_outputs(
    spark, delivery_dir, odd_dir, warehouse, tmp_path
):
    row_counts = dict(
        collect_rows(
            full_rebuild(spark, delivery_dir, warehouse.root),
            "output_name",
            "row_count",
        )
    )
    assert len(row_counts) == 13
    assert not [name for name in warehouse.names() if warehouse.superseded(name)]
    num_states = len(sql_rows(odd_dir, plain_sql.load_job_sql("top_state_revenue")))
    assert row_counts.pop("batch_analytics_run") == 5 + 5 + 3 * num_states
    assert row_counts == {
        job: len(sql_rows(odd_dir, plain_sql.load_job_sql(job))) for job in row_counts
    }
    job_by_table = {
        DAILY_SALES: "daily_sales_by_category",
        SESSION_STORE_TABLE: "load_session_store",
        FUNNEL: "conversion_funnel",
        JOURNEYS_TABLE: "purchase_journeys",
        STATE_CHART.name: "state_revenue_report",
        AFFINITY_CHART.name: "affinity_report",
        TREND_CHART.name: "category_revenue_trend",
        SEGMENT_CHART.name: "segment_summary",
    }
    assert_stored(warehouse, odd_dir, job_by_table)
    assert_lookups_work(spark, warehouse, odd_dir)

    empty_run_df = full_rebuild(
        spark, write_input_files(tmp_path / "empty", {}), warehouse.root
    )
    assert collect_rows(empty_run_df.filter("row_count > 0")) == [
        ("batch_analytics_run", 3, 5)
    ]
    assert not warehouse.has(FUNNEL_CHART.name)


def test_interrupted_rebuild_resumes_unless_input_changed(
    spark, delivery_dir, warehouse, monkeypatch, tmp_path
):
    started_stages, pending_failures = [], []

    def make_stub_stage(stage_number: int) -> Stage:
        def run(*_):
            started_stages.append(stage_number)
            if stage_number in pending_failures:
                raise InterruptedError(pending_failures.pop())

        return Stage(
            run, {f"output {stage_number}": lambda _: spark.range(stage_number)}
        )

    def run_rebuild(*failing_stages: int) -> list[int]:
        started_stages.clear()
        pending_failures.extend(failing_stages)
        try:
            assert full_rebuild(spark, delivery_dir, warehouse.root).count() == 5
        except InterruptedError:
            assert failing_stages
        return started_stages

    monkeypatch.setattr(
        rebuild,
        "STAGES",
        {stage_number: make_stub_stage(stage_number) for stage_number in STAGES},
    )
    assert run_rebuild(3) == [1, 2, 3]
    assert run_rebuild() == [3, 4, 5]
    assert run_rebuild(2) == [1, 2]
    (tmp_path / "delivery" / "sessions_10.json").write_text("[]")
    assert run_rebuild(2) == [1, 2]


def test_reports_with_missing_sources_are_skipped_with_warning(
    spark, delivery_dir, warehouse, caplog
):
    assert (
        collect_rows(
            full_rebuild(spark, delivery_dir, warehouse.root, stage=5),
            "stage",
            "row_count",
        )
        == [(5, 0)] * 4
    )
    assert [
        record.levelname for record in caplog.records if "Skipping" in record.message
    ] == ["WARNING"] * 4


def test_load_document_store_is_idempotent(spark, delivery_dir, odd_dir, warehouse):
    first_run, second_run = (
        collect_rows(load_document_store(spark, delivery_dir, warehouse.root))
        for _ in range(2)
    )
    totals_sql = (
        "SELECT 'transactions', count(*), CAST(sum(amount) AS DOUBLE) FROM typed_orders"
    )
    assert first_run == second_run and len(first_run) == 5
    assert sql_rows(odd_dir, plain_sql.expand_query(totals_sql))[0] in first_run


def test_truncated_file_fails_load_before_any_overwrite(spark, delivery_dir, warehouse):
    load_document_store(spark, delivery_dir, warehouse.root)
    original_locations = {name: warehouse.locations(name) for name in warehouse.names()}
    cases = [
        (load_document_store, name, -5)
        for name in ("categories", "products", "users", "transactions")
    ]
    for job, name, truncate_at in [
        *cases,
        (full_rebuild, "products", 0),
        (batch_analytics_run, "transactions", -1),
    ]:
        path = Path(delivery_dir, f"{name}.json")
        original_bytes = path.read_bytes()
        path.write_bytes(original_bytes[:truncate_at])
        with pytest.raises(MalformedDeliveryError, match=path.name):
            job(spark, delivery_dir, warehouse.root)
        path.write_bytes(original_bytes)
    assert {
        name: warehouse.locations(name) for name in warehouse.names()
    } == original_locations


def test_batch_analytics_writes_results_as_csv(
    spark, delivery_dir, odd_dir, warehouse, caplog
):
    metrics_df = batch_analytics_run(spark, delivery_dir, warehouse.root)
    assert "sessions_9.json" in caplog.text
    assert_stored(
        warehouse,
        odd_dir,
        {BASELINE_TABLE: "affinity_baseline", STATE_REVENUE: "top_state_revenue"},
    )
    expected_pairs = sql_rows(odd_dir, plain_sql.load_job_sql("affinity_report"))
    actual = collect_rows(
        metrics_df.filter("result = 'product_affinity'"), "subject", "metric_value"
    )
    assert actual == sorted(
        (f"{pair[1]}|{pair[2]}", pair[4]) for pair in expected_pairs
    )
    assert {warehouse.current(name).format for name in warehouse.names()} == {"csv"}


def test_cli_imports_data_runs_jobs_and_queries_outputs(
    spark, delivery_dir, tmp_path, capsys
):
    def run_cli(*args) -> str:
        cli.run(spark, cli.build_parser().parse_args(map(str, args)))
        return capsys.readouterr().out

    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    assert "shop_sessions" in run_cli("import_delivery", delivery_dir, tables_dir)
    run_cli("recent_sessions", tables_dir, "--count", 2, "--save", tmp_path / "recent")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/recent").select("recency_rank").distinct()
    ) == [(1,), (2,)]
    for _ in range(2):
        run_cli("load_product_catalog", tables_dir, "--output-dir", output_dir)
    assert "|10 " in run_cli("sql", output_dir, "SELECT count(*) FROM products")
    assert run_cli("superseded", output_dir).count("products/data-") == 1


def test_cli_parser_supports_every_job():
    parser = cli.build_parser()
    for name, job in JOBS.items():
        extra_args = (
            ["second"]
            if name in [*LOOKUPS, "import_delivery", "backfill_document_store"]
            else []
        )
        assert parser.parse_args([name, "in", *extra_args]).job is job
    assert (
        parser.parse_args(
            ["conversion_model", "in", "--cutoff", "2026-02-01"]
        ).cutoff.month
        == 2
    )
    assert parser.parse_args(
        ["user_device_history", "in", "--families", "geo", "device"]
    ).families == ["geo", "device"]
