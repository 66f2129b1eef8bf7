"""End-to-end tests for the CLI commands. The malformed input lines are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

import tillroll
from tests.support import (
    assert_same_rows,
    on_day,
    make_order,
    make_orders_df,
    write_json_lines,
)
from tillroll.cli import main

BATCH_COMMAND = (
    "batch --orders-source-file ~/orders.json --products-source-file ~/products.json"
)
EXPECTED_SUMMARY = [("p1", 2, 6.0, 2, 6.0, 3.0, "Harbour")]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with two source files and a job config."""
    sale = on_day(1, price=4.0)
    write_json_lines(
        tmp_path / "orders.json", [sale, sale, "", on_day(2, price=2.0), "{cut"]
    )
    write_json_lines(
        tmp_path / "products.json", [{"productid": "p1", "categoryname": "Toys"}] * 2
    )
    (tmp_path / "job.toml").write_text(f"""
        target-path = "{tmp_path}/summary"
        target-price-behavior-path = "{tmp_path}/log"
        target-products-path = "{tmp_path}/products"
    """)

    def run_command(command: str, *extra_args: str) -> int:
        return main(
            [arg.replace("~", str(tmp_path)) for arg in command.split()]
            + list(extra_args)
        )

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_batch_job_writes_three_tables_and_overwrites_on_rerun(run, table, tmp_path):
    assert run(f"{BATCH_COMMAND} --config ~/job.toml --local-mode") == 0
    assert_same_rows(table("summary"), EXPECTED_SUMMARY)
    assert_same_rows(
        table("log").select("change", "price"), [("rice", 4.0), ("fall", 2.0)]
    )
    assert_same_rows(table("products"), [(None, "Toys", "p1", None)] * 2)

    write_json_lines(tmp_path / "orders.json", [make_order(product_id="p2")])
    write_json_lines(tmp_path / "products.json", [{"brandname": "p2"}])
    (tmp_path / "summary" / "_temporary").mkdir()
    assert run(f"{BATCH_COMMAND} --config ~/job.toml") == 0
    for name in ("summary", "log", "products"):
        assert [row[0] for row in table(name).collect()] == ["p2"]


def test_price_log_and_convert_run_standalone(run, table):
    assert run("price-log --orders-source-file ~/orders.json --config ~/job.toml") == 0
    assert (
        run("convert products --source-file ~/products.json --config ~/job.toml") == 0
    )
    assert (table("log").count(), table("products").count()) == (2, 2)


def test_job_config_supports_nested_schema_and_custom_output_format(
    spark, run, tmp_path
):
    write_json_lines(
        tmp_path / "coupons.json", [{"coupon": {"percent": 5}, "tags": "none"}]
    )
    (tmp_path / "nested.toml").write_text(f"""
        target-file-format = "orc"
        target-orders-path = "{tmp_path}/coupons"
        datasets.orders = {{ coupon = "struct<percent:int>", tags = "array<string>" }}
    """)
    assert (
        run("convert orders --source-file ~/coupons.json --config ~/nested.toml") == 0
    )
    assert spark.read.orc(str(tmp_path / "coupons")).collect() == [((5,), None)]


@pytest.mark.parametrize(
    ("line", "named"),
    [
        (f"{BATCH_COMMAND} --common-config ~/job.toml", "dataset 'orders'"),
        (f"{BATCH_COMMAND} --config ~/absent.toml", "absent.toml"),
        (f"{BATCH_COMMAND} ~/absent.json --config ~/job.toml", "absent.json"),
        ("convert refunds --source-file ~/orders.json", "dataset 'refunds'"),
        ("stream dedup-orders --source ~ --checkpoint ~/state", "needs --output"),
        ("stream dedup-orders --source ~ --output ~/orders", "needs --checkpoint"),
        (
            "stream category-sales --source ~ --output ~/o --checkpoint ~/state",
            "needs --catalog",
        ),
        (
            "stream feed-health --source ~ --output ~/typo --export ~/copy",
            "nothing is stored",
        ),
        ("export summary --store ~/typo --output ~/copy", "nothing is stored"),
        ("report top_location --data-dir ~ --as-of 2024-01-01", "takes no --as-of"),
    ],
)
def test_invalid_command_reports_error_without_writing_output(
    run, tmp_path, capsys, line, named
):
    paths_before = set(tmp_path.iterdir())
    assert run(line) == 1
    assert named in capsys.readouterr().err
    assert set(tmp_path.iterdir()) == paths_before


def test_missing_argument_exits_with_usage_error():
    command = [
        sys.executable,
        "-m",
        "tillroll",
        "batch",
        "--orders-source-file",
        "orders.json",
    ]
    root = Path(tillroll.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 2 and "--products-source-file" in result.stderr


def test_validate_quarantines_malformed_lines_and_is_idempotent(run, table):
    command = "validate --orders-source-file ~/orders.json --accepted ~/good --quarantine ~/bad"
    assert (run(command), run(command)) == (0, 0)
    assert table("good").count() == 3
    assert_same_rows(table("bad").drop("file_name"), [(5, "broken", "{cut")])


def test_loaded_tables_can_be_exported_from_store(run, table):
    assert run("load-orders --orders-source-file ~/orders.json --store ~/store") == 0
    assert (
        run("load-products --products-source-file ~/products.json --store ~/store") == 0
    )
    for name in ("summary", "catalog"):
        assert run(f"export {name} --store ~/store --output ~/{name}") == 0
    assert_same_rows(table("summary"), EXPECTED_SUMMARY)
    assert_same_rows(table("catalog"), [(None, "Toys", "p1", None)])


def test_published_history_can_be_streamed(spark, run, table, tmp_path):
    make_orders_df(spark, [make_order(), make_order(seller_id="s2")]).write.parquet(
        str(tmp_path / "history")
    )
    assert run("publish --orders-table ~/history --topic ~/topic") == 0
    command = "stream live-location-activity --source ~/topic --output ~/live --checkpoint ~/state"
    assert run(f"{command} --catch-up --windows", "2 hours", "1 hour", "0 seconds") == 0
    assert run(f"{command} --export ~/counts") == 0
    assert_same_rows(
        table("counts").select("seller_count", "product_count"), [(2, 2)] * 2
    )


def test_report_respects_as_of_date(run, table, awkward_dir):
    command = "report demand_forecast --as-of 2024-02-01 --output ~/forecast --data-dir"
    assert run(command, awkward_dir) == 0
    assert (
        str(min(row.forecast_day for row in table("forecast").collect()))
        == "2024-02-01"
    )


def test_report_rerun_overwrites_output_table(run, table, awkward_dir):
    row_counts = set()
    for _ in range(2):
        assert (
            run("report daily_product_sales --output ~/daily --data-dir", awkward_dir)
            == 0
        )
        row_counts.add(table("daily").count())
    assert len(row_counts) == 1 and 0 not in row_counts


def test_plans_command_lists_names_and_descriptions(run, capsys):
    assert run("plans") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["top_location"]
        == "The location where each product is ordered most."
    )
