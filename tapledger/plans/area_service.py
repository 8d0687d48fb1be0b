"""Area service jobs: compute shares by area, sales region and brand, and export the client's files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, map_from_arrays

from tapledger.codes import PAPER
from tapledger.operators import area_share, catalogues
from tapledger.operators.marts import AREA_COLUMNS, supplier_mart
from tapledger.operators.masters import get_city_entries
from tapledger.operators.scaling import prepare_lookup, union_by_name
from tapledger.plans import marts, upstream
from tapledger.plans.run import Job, Months, Run
from tapledger.sources.formats import TSV, Delimited
from tapledger.sources.tables import create_literal_df

# Maps each client result set to its levels and its area columns, in file order.
RESULT_SETS = {
    "ANVR01": (("L0", "L1"), ("addr1",)),
    "ANVR02": (("L2", "L2S"), ("addr1", "addr2")),
    "ANVR03": (("L3",), ("addr1", "addr2", "addr3d")),
    "ANVR04": (("L4",), ("addr1", "addr2", "addr3d", "addr3r")),
    "ANVR05": (("L5",), ("addr1", "addr2", "post_cd")),
    "ANVR06": (("L6",), ("addr1", "addr2", "post_cd", "addr3d", "addr3r")),
}
REGION_SET = "ANVR13"
AREA_LISTS = {code: code.replace("ANVR", "ADDR") for code in RESULT_SETS}
EXPORTED_FILES = (
    *RESULT_SETS,
    REGION_SET,
    *AREA_LISTS.values(),
    "CD_DIMENSION",
    "CD_ANVR",
    "LV2W_MAP",
)
BRAND_REPORTS = ("soju", "beer")

# Header overrides for the client's files. Other columns use their upper-cased name.
HEADINGS = {
    "ym": "YM",
    "set_cd": "ANVR_SET_CD",
    "set_no": "ANVR_SET_NO",
    "set_levels": "ANVR_SET_DEF",
    "addr1": "LEVEL1",
    "addr2": "LEVEL2",
    "addr3d": "LEVEL3",
    "addr3r": "LEVEL4",
    "wide_region": "LEVEL2W",
    "mn_nm": "MENU_NM",
    "fltr_id1": "DENOM_CD",
    "deno_desc": "DENOM_NM",
    "deno_predicate": "DENOM_DEF",
    "fltr_id2": "NUMER_CD",
    "nume_desc": "NUMER_NM",
    "nume_predicate": "NUMER_DEF",
}

# The client stores both feeds in one table and identifies paper-feed months by this offset.
_PAPER_MONTH_OFFSET = 700_000


def _get_heading(column: str) -> str:
    return HEADINGS.get(column, column.upper())


def _result_set_code() -> Column:
    code_by_level = {
        level: code for code, (levels, _) in RESULT_SETS.items() for level in levels
    }
    return map_from_arrays(lit(list(code_by_level)), lit(list(code_by_level.values())))[
        col("lvl")
    ]


def _export(
    run: Run,
    name: str,
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    file_format: Delimited,
) -> None:
    """Write a client file with the month label as its first column."""
    label = (
        (col("wr_dt").cast("int") + _PAPER_MONTH_OFFSET).cast("string")
        if run.feed == PAPER
        else col("wr_dt")
    )
    labelled = rows.withColumn("ym", label)
    headings = {column: _get_heading(column) for column in ("ym", *columns)}
    run.deliver(
        f"area_export/{name}",
        labelled,
        order_by,
        headings=headings,
        file_format=file_format,
    )


def _export_shares(
    run: Run,
    code: str,
    shares: DataFrame,
    areas: Sequence[str],
    order_by: Sequence[str],
    file_format: Delimited,
) -> None:
    menu_filters = run.tables["menus"].select("mn_id", "fltr_id1", "fltr_id2")
    export_df = shares.join(prepare_lookup(menu_filters), "mn_id", "left").withColumn(
        "set_cd", lit(code)
    )
    columns = [
        "set_cd",
        *areas,
        "fltr_id2",
        "fltr_id1",
        *area_share.SHARE_COLUMNS,
        "yn",
    ]
    _export(run, code, export_df, columns, order_by, file_format)


def derive_area_shares(
    run: Run, months: Months = None, levels: Sequence[str] = area_share.ALL_LEVELS
) -> DataFrame:
    """Compute area shares from the current mart and menus without publishing them."""
    mart, share_book = run.together(
        lambda: marts.area_purchases(run, months),
        lambda: upstream.build_share_book(run, upstream.menus(run, "area")),
    )
    return area_share.area_shares(mart, share_book, levels, run.settings)


@Job
def compute_area_shares(run: Run) -> DataFrame:
    """Publish the shares for every area menu at all levels, partitioned by result set."""
    return run.publish(
        "share_area",
        lambda: derive_area_shares(run).withColumn("set_cd", _result_set_code()),
        partition_by=["set_cd"],
    )


def _build_code_tables(run: Run) -> dict[str, DataFrame]:
    """Build the lookup tables for the codes in the result files, for each month of the run."""

    def explode_months(df: DataFrame) -> DataFrame:
        return df.withColumn("wr_dt", explode(lit(run.months)))

    rules = run.tables["filter_rules"]
    items = run.tables["item_master"]
    menus = catalogues.menu_catalogue(
        upstream.menus(run, "area"), rules, run.months[-1]
    )
    active = explode_months(catalogues.with_predicates(menus, rules, items)).filter(
        col("crtn_ym") <= col("wr_dt")
    )
    set_levels = {
        code: " ".join(levels) for code, (levels, _) in RESULT_SETS.items()
    } | {REGION_SET: "Level2W"}
    set_rows = [(code, code[-2:], levels) for code, levels in set_levels.items()]
    return {
        "CD_DIMENSION": active.select(
            "mn_nm",
            "nume_desc",
            "fltr_id2",
            "nume_predicate",
            "deno_desc",
            "fltr_id1",
            "deno_predicate",
            "wr_dt",
        ),
        "CD_ANVR": explode_months(
            create_literal_df(
                run.spark, set_rows, "set_cd string, set_no string, set_levels string"
            )
        ),
        "LV2W_MAP": explode_months(
            get_city_entries(upstream.control_lists(run), "wide_region")
        ),
    }


@Job
def export_area_shares(run: Run, delimiter: str = "\t") -> DataFrame:
    """Export the area client's files: each result set, its area list, and the code tables.

    Returns total and masked row counts per result set and area, read back from the exported files.
    """
    shares = compute_area_shares.ensure(run.keeping())
    file_format = Delimited(delimiter, quote_empty=False)
    tasks = []
    for code, (_, areas) in RESULT_SETS.items():
        set_shares = shares.filter(col("set_cd") == code)
        area_list = set_shares.select("wr_dt", *areas).distinct()
        tasks.append(
            partial(_export_shares, run, code, set_shares, areas, (), file_format)
        )
        tasks.append(
            partial(
                _export, run, AREA_LISTS[code], area_list, areas, areas, file_format
            )
        )
    for name, table in _build_code_tables(run).items():
        columns = table.drop("wr_dt").columns
        tasks.append(partial(_export, run, name, table, columns, columns, file_format))
    run.together(*tasks)

    exported = union_by_name(
        *(
            run.read(f"area_export/{code}", file_format=file_format)
            for code in RESULT_SETS
        )
    )
    keys = ["ym", "set_cd", *AREA_COLUMNS]
    renamed = exported.select(
        *(col(_get_heading(name)).alias(name) for name in (*keys, "yn"))
    ).fillna("")
    return renamed.groupBy(*keys).agg(
        count("*").alias("row_cnt"), count_if(col("yn") == "Y").alias("masked_cnt")
    )


@Job
def build_supplier_mart(run: Run) -> DataFrame:
    """Publish each supplier's sales to end buyers per product, with its sales region."""
    masters = (
        run.tables["item_master"],
        upstream.company_master(run),
        upstream.control_lists(run),
    )
    return run.publish(
        "mart_supplier", lambda: supplier_mart(marts.end_buyer_lines(run), *masters)
    )


@Job
def compute_region_shares(run: Run) -> DataFrame:
    """Publish and export shares by supplier sales region. The underlying unmasked totals are also stored."""
    mart = build_supplier_mart.ensure(run)
    menus = upstream.menus(run, "area").filter(col("sup_yn") == "Y")
    totals = run.publish(
        "region_totals",
        lambda: area_share.region_totals(mart, upstream.build_share_book(run, menus)),
    )
    shares = run.publish(
        "share_supplier_region", lambda: area_share.region_shares(totals, run.settings)
    )
    _export_shares(
        run,
        REGION_SET,
        shares,
        ["wide_region"],
        ["wide_region", "fltr_id1", "fltr_id2"],
        TSV,
    )
    return shares


@Job
def compute_brand_shares(run: Run) -> DataFrame:
    """Publish the regional soju and beer brand reports, each as a table and as a sheet."""
    shares = run.publish(
        "share_brand",
        lambda: area_share.brand_shares(
            marts.area_purchases(run), run.tables["item_master"], run.settings
        ),
        partition_by=["report"],
    )
    order_by = ["lvl", *AREA_COLUMNS, *area_share.BRAND_COLUMNS]
    run.deliver(
        "brand_report", shares, order_by, split_by=["report"], sheets=BRAND_REPORTS
    )
    return shares
