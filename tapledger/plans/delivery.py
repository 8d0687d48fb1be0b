"""Jobs that deliver a closed month to the clients and report what each client received."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tapledger.functions.months import fiscal_labels
from tapledger.operators.scaling import union_by_name
from tapledger.plans import area_service, closing, matrix_service, trend_service
from tapledger.plans.run import Run
from tapledger.sources.formats import CSV, TSV
from tapledger.sources.tables import create_literal_df

# A client's delivered files and tables, read back and keyed by client-facing name.
Outputs = dict[str, DataFrame]


def _read_area_files(run: Run) -> Outputs:
    return {
        name: run.read(f"area_export/{name}", file_format=TSV)
        for name in area_service.EXPORTED_FILES
    }


def _read_retailer_files(run: Run) -> Outputs:
    sheets = {"COMP_INFO": "companies", "ANALYSIS_RESULT": "ratios"}
    return {
        name: run.read_sheet(f"retailer_export/{sheet}", TSV)
        for name, sheet in sheets.items()
    }


def _read_trend_tables(run: Run) -> Outputs:
    store, (year, period) = trend_service.get_default_store(run), fiscal_labels(
        run.month
    )
    labels = {"fiscal_year": year, "period": period}
    return {
        name: store.table(name, key).read(labels[key])
        for name, key in trend_service.CLIENT_TABLES.items()
    }


def _read_report_sheets(
    run: Run, report: str, split_by: str, sheets: Sequence[str]
) -> Outputs:
    df = run.read(report, file_format=CSV)
    return {sheet: df.filter(col(split_by) == sheet) for sheet in sheets}


_OUTPUT_READERS: dict[str, Callable[[Run], Outputs]] = {
    "area": _read_area_files,
    "retailer": _read_retailer_files,
    "brand": lambda run: _read_report_sheets(
        run, "brand_report", "report", area_service.BRAND_REPORTS
    ),
    "trend": _read_trend_tables,
    "matrix": lambda run: _read_report_sheets(
        run, "matrix_report", "sheet", matrix_service.SHEETS
    ),
    "transaction": lambda run: {"lines": run.read("transaction_feed")},
}


def deliver_month(run: Run, client: str = "all") -> DataFrame:
    """Deliver a month to one or all clients, including every file, sheet, code table and table load.

    Missing or stale upstream datasets are built first. Returns each client's ``status``
    ('done' or 'failed') and its failed steps. A rerun repeats only unfinished work.
    """
    clients = closing.resolve_clients(client)
    results = closing.run_steps(
        run.for_months(run.month), closing.select_steps(clients)
    )
    rows = []
    for name in clients:
        failed = [
            step.dataset
            for step, status, _ in results
            if status == "failed" and name in step.clients
        ]
        rows.append((name, "failed" if failed else "done", ", ".join(failed)))
    return create_literal_df(
        run.spark, rows, "client string, status string, failed_steps string"
    )


def delivery_receipt(run: Run, client: str = "all") -> DataFrame:
    """Read back each delivered file and table and return its row count for the month.

    Empty outputs are listed with a count of 0. The header is also reported for retailer files.
    """
    run = run.for_months(run.month)
    manifest_rows = []
    row_markers = []
    for name in closing.resolve_clients(client):
        for output, df in _OUTPUT_READERS[name](run).items():
            manifest_rows.append(
                (name, output, ",".join(df.columns) if name == "retailer" else None)
            )
            row_markers.append(
                df.select(lit(name), lit(output), lit(True)).toDF(
                    "client", "output_nm", "is_row"
                )
            )
    manifest = create_literal_df(
        run.spark,
        manifest_rows,
        "client string, output_nm string, retailer_header string",
    )
    return (
        union_by_name(manifest, *row_markers)
        .groupBy("client", "output_nm")
        .agg(
            count("is_row").alias("row_cnt"),
            F.max("retailer_header").alias("retailer_header"),
        )
    )
