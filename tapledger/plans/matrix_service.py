"""Matrix service jobs: compute the brand matrix per city and audit its invalid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, isnull

from tapledger.operators import checks, matrix
from tapledger.plans import marts, upstream
from tapledger.plans.run import Job, Months, Run

# Sheet names and column headers of the client's report.
SHEETS = (matrix.TOTAL, "Draught", "Normal", "Others")
HEADINGS = {
    "wr_dt": "Date",
    "branch": "Branch",
    "addr1": "Sido",
    "addr2": "Gu",
    "brand": "Brand",
    "category": "Market Category",
    "tier": "Client Category",
    "division": "Division",
    "market_vol": "Market Volume",
    "market_ms": "Market MS",
    "cate_vol": "Category Volume",
    "cate_ms": "Category MS",
}


def _get_city_trade(run: Run, months: Months = None) -> DataFrame:
    return run.derive_once(
        "city_trade",
        lambda missing_months: matrix.city_trade(
            marts.matrix_lines(run, missing_months)
        ),
        months,
    )


def _compute_shares(
    run: Run, denominators_df: DataFrame, numerators_df: DataFrame
) -> DataFrame:
    return matrix.matrix_shares(
        denominators_df,
        numerators_df,
        run.tables["item_master"],
        upstream.control_lists(run),
    )


@Job
def compute_matrix_shares(run: Run) -> DataFrame:
    """Publish the share matrix with its denominators and numerators, and export one sheet per market category."""
    trade_df = _get_city_trade(run)
    denominators_df, numerators_df = run.together(
        lambda: run.publish(
            "matrix_denominators", lambda: matrix.compute_denominators(trade_df)
        ),
        lambda: run.publish(
            "matrix_numerators", lambda: matrix.compute_numerators(trade_df)
        ),
    )
    shares_df = run.publish(
        "share_matrix", lambda: _compute_shares(run, denominators_df, numerators_df)
    )
    report_df = shares_df.filter(col("category").isin(*SHEETS)).withColumn(
        "sheet", col("category")
    )
    sort_columns = ["addr1", "addr2", "brand", "tier", "division"]
    run.deliver(
        "matrix_report",
        report_df,
        sort_columns,
        headings=HEADINGS,
        split_by=["sheet"],
        sheets=SHEETS,
    )
    return shares_df


@Job
def audit_matrix(run: Run) -> DataFrame:
    """Fail if the matrix has a null metric; otherwise report the source lines of cells with a non-positive amount."""

    def derive_shares(months: list[str]) -> DataFrame:
        trade_df = _get_city_trade(run, months)
        return _compute_shares(
            run,
            matrix.compute_denominators(trade_df),
            matrix.compute_numerators(trade_df),
        )

    shares_df = run.read_or("share_matrix", derive_shares)
    has_null = exists(array(*matrix.METRIC_COLUMNS), isnull)
    checks.require_no_violations(
        shares_df, shares_df.filter(has_null), "the matrix has a null figure"
    )
    lines_df = run.publish(
        "matrix_negative_lines",
        lambda: matrix.find_negative_cell_lines(
            marts.matrix_lines(run), _get_city_trade(run)
        ),
    )
    returns_df = lines_df.filter("is_return").select(
        "wr_dt", "byr_rgno", "addr1", "addr2", "item", "volume", "sup_amt"
    )
    run.together(
        lambda: run.deliver(
            "matrix_audit/lines",
            lines_df,
            ["addr1", "addr2", "mkt_ctgy_nm", "iss_id", "item_no"],
        ),
        lambda: run.deliver(
            "matrix_audit/returns",
            returns_df.distinct(),
            ["addr1", "addr2", "byr_rgno", "item"],
        ),
    )
    return lines_df
