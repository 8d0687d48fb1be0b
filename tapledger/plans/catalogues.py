"""Jobs that write the client catalogues. These reflect the current master tables, so a rerun writes a new version.

Sheet layouts are configured in the 'catalogue_column' control list. ``code`` identifies a single
sheet (``items/area/B``, ``menus/trend``) or a prefix shared by several (``items/area``, ``items``);
``code2`` is the column name, ``val`` its heading and ``seq`` its position. The most specific code takes
precedence, and a sheet with no match uses the default columns. Product sheets start with ``list_no``,
headed 'NO', unless the layout positions it elsewhere. The 'market_name' list maps market codes to names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from tapledger.errors import MissingInput, check_choice
from tapledger.operators import catalogues, cohorts
from tapledger.operators.scaling import union_by_name
from tapledger.plans import upstream
from tapledger.plans.run import Run

CLIENTS = ("area", "trend", "matrix", "brand")

# Default columns for each sheet, in order, mapped to their client-facing headings.
MENU_HEADINGS = {
    "mn_id": "Menu",
    "mn_nm": "Title",
    "deno_desc": "Denominator",
    "nume_desc": "Numerator",
    "crtn_ym": "Since",
}
ITEM_HEADINGS = {
    "list_no": "No",
    "item": "Product",
    "item_id": "Product Id",
    "brnd_nm": "Brand",
    "mfg_nm": "Maker",
    "vsl_type_cd": "Container",
    "vsl_size": "Size (ml)",
}
MARKET_CODE_HEADINGS = {"mkt_cd": "Market", "mkt_nm": "Market Name"}
MARKET_HEADINGS = {**MARKET_CODE_HEADINGS, "item": "Product"}
HAND_SET_MARKET_HEADINGS = {"item": "ITEM", "mkt_nm": "MARKET_NAME"}
MARKET_LIST_HEADINGS = {"mkt_nm": "MARKET_NAME", "mkt_cd": "MARKET_CODE"}


class _SheetSpec(NamedTuple):
    """Specification of a sheet to write. The last ``order_by`` column is the row key."""

    title: str
    dataset: str
    rows: DataFrame
    order_by: Sequence[str]
    headings: Mapping[str, str]

    def write(self, run: Run) -> None:
        run.replacing().deliver(
            self.dataset, self.rows, self.order_by, headings=self.headings
        )

    def cells(self, run: Run) -> DataFrame:
        sheet_df = run.read_sheet(self.dataset)
        key_column = self.headings.get(self.order_by[-1], sheet_df.columns[0])
        return catalogues.unpivot_sheet(sheet_df, key_column).select(
            lit(self.title).alias("sheet"), "*"
        )


def _filter_by_client(catalogue: DataFrame, client: str) -> DataFrame:
    check_choice("client", client, ("all", *CLIENTS))
    return (
        catalogue if client == "all" else catalogue.filter(col("service_cd") == client)
    )


def _get_configured_layouts(run: Run) -> dict[str, dict[str, str]]:
    """Return the ordered column-to-heading mapping for each code in the 'catalogue_column' list."""
    entries = (
        upstream.control_lists(run)
        .filter(col("list_cd") == "catalogue_column")
        .distinct()
    )
    layouts: dict[str, dict[str, str]] = defaultdict(dict)
    for entry in entries.orderBy(asc_nulls_last("seq"), "code2").collect():
        layouts[entry.code][entry.code2] = entry.val or entry.code2
    return layouts


def _encode_folder_name(value: str | None) -> str:
    if not value:
        return "@none" if value is None else "@empty"
    return quote(value, safe="").replace(".", "%2E")


def _split_sheets(
    run: Run,
    kind: str,
    df: DataFrame,
    split_by: Sequence[str],
    order_by: Sequence[str],
    defaults: Mapping[str, str],
) -> list[_SheetSpec]:
    """Build one sheet spec per distinct ``split_by`` key, using its configured layout or ``defaults``."""
    layouts, sheets = _get_configured_layouts(run), []
    kind_layouts = (
        headings for code, headings in layouts.items() if code.partition("/")[0] == kind
    )
    if missing_columns := sorted(set().union(*kind_layouts).difference(df.columns)):
        raise MissingInput(
            f"the catalogue of {kind} has no columns {', '.join(missing_columns)}"
        )
    for values in df.select(*split_by).distinct().collect():
        path_parts = ["none" if value is None else value for value in values]
        candidate_codes = (
            "/".join([kind, *path_parts[:depth]])
            for depth in range(len(path_parts), -1, -1)
        )
        headings = next(
            (layouts[code] for code in candidate_codes if code in layouts), defaults
        )
        if "list_no" in order_by and "list_no" not in headings:
            headings = {"list_no": "NO", **headings}
        sheet_filter = reduce(
            and_, (col(name).eqNullSafe(value) for name, value in zip(split_by, values))
        )
        dataset = "/".join(["catalogue", kind, *map(_encode_folder_name, values)])
        sheets.append(
            _SheetSpec(
                "/".join(path_parts),
                dataset,
                df.filter(sheet_filter),
                order_by,
                headings,
            )
        )
    return sheets


def _build_item_sheets(
    run: Run, items: DataFrame, defaults: Mapping[str, str] = ITEM_HEADINGS
) -> list[_SheetSpec]:
    return _split_sheets(
        run, "items", items, ["service_cd", "group_cd"], ["list_no", "item"], defaults
    )


def _write_sheets(run: Run, sheets: Sequence[_SheetSpec]) -> None:
    run.together(*(partial(sheet.write, run) for sheet in sheets))


def write_menu_catalogue(
    run: Run, client: str = "all", *, headings: Mapping[str, str] = MENU_HEADINGS
) -> DataFrame:
    """Write the menus in effect in the run's month, one sheet per service."""
    menus = _filter_by_client(
        catalogues.menu_catalogue(
            run.tables["menus"], run.tables["filter_rules"], run.month
        ),
        client,
    )
    _write_sheets(
        run, _split_sheets(run, "menus", menus, ["service_cd"], ["mn_id"], headings)
    )
    return menus


def write_item_catalogue(
    run: Run, client: str = "all", *, headings: Mapping[str, str] = ITEM_HEADINGS
) -> DataFrame:
    """Write the product catalogue, one sheet per service and product group."""
    items = _filter_by_client(
        catalogues.item_catalogue(run.tables["item_master"]), client
    )
    _write_sheets(run, _build_item_sheets(run, items, headings))
    return items


def _build_named_market_sheets(run: Run) -> list[_SheetSpec]:
    names = catalogues.market_names(upstream.control_lists(run))
    manual_items = (
        cohorts.market_items(run.tables["item_master"])
        .filter(~col("by_rule"))
        .join(names, "mkt_cd")
    )
    return [
        _SheetSpec(
            "market_items",
            "catalogue/hand_set_markets",
            manual_items,
            ["mkt_cd", "item"],
            HAND_SET_MARKET_HEADINGS,
        ),
        _SheetSpec(
            "markets", "catalogue/market_list", names, ["mkt_cd"], MARKET_LIST_HEADINGS
        ),
    ]


def write_client_catalogues(run: Run, client: str = "all") -> DataFrame:
    """Write the full product catalogue for one or all clients, then read it back and return the unpivoted cells.

    There is one sheet per service and product group; products without a group are excluded. The area
    client also receives the list of named markets and the products manually assigned to them.
    """
    items = _filter_by_client(
        catalogues.item_catalogue(run.tables["item_master"]), client
    )
    sheets = _build_item_sheets(run, items.filter(col("group_cd").isNotNull()))
    if client in ("all", "area"):
        sheets += _build_named_market_sheets(run)
    if not sheets:
        raise MissingInput(f"the {client} service has no products")
    _write_sheets(run, sheets)
    return union_by_name(
        *run.together(*(partial(sheet.cells, run) for sheet in sheets))
    )


def write_market_catalogue(run: Run) -> DataFrame:
    """Write the retailer service's product-to-market mapping and market code lookup sheets."""
    run, markets = run.replacing(), cohorts.market_items(run.tables["item_master"])
    named_markets = catalogues.with_market_names(markets, upstream.control_lists(run))
    market_codes = named_markets.select(*MARKET_CODE_HEADINGS).distinct()
    run.together(
        lambda: run.deliver(
            "catalogue/markets",
            named_markets,
            ["mkt_cd", "item"],
            headings=MARKET_HEADINGS,
        ),
        lambda: run.deliver(
            "catalogue/market_codes",
            market_codes,
            ["mkt_cd"],
            headings=MARKET_CODE_HEADINGS,
        ),
    )
    return markets
