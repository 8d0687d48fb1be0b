"""Row factories for the input tables. All companies, products and addresses are synthetic test data."""

from __future__ import annotations

from datetime import datetime, timezone

ON_PREMISE_TEXT = "2000000000001;03;05;라거"
HOUSEHOLD_TEXT = "2000000000001;01;05;라거"
ARRIVAL_TIME = datetime(2022, 2, 1, tzinfo=timezone.utc)


def _make_line(
    month: str, supplier: str, buyer: str | None, amount: float | None
) -> dict:
    ids = {"iss_id": "I1", "item_no": "1", "wr_dt": month, "iss_dt": f"{month}01"}
    return {
        **ids,
        "sup_rgno": supplier,
        "byr_rgno": buyer,
        "item_up": 10.0,
        "sup_amt": amount,
    }


def make_invoice(
    month="202201",
    supplier="S1",
    buyer="B1",
    text=ON_PREMISE_TEXT,
    amount=100.0,
    **more,
) -> dict:
    raw_fields = {
        "feed": "dti",
        "item_nm": text,
        "item_sz": "500ml",
        "item_qt": "10",
        "rcv_ts": ARRIVAL_TIME,
    }
    return {**_make_line(month, supplier, buyer, amount), **raw_fields, **more}


def base(name="라거", supplier="S1", buyer="B1", amount=100.0, **more) -> dict:
    return {
        **_make_line("202210", supplier, buyer, amount),
        "clean_nm": name,
        "item_sz": 500.0,
        "item_qt": 10.0,
        **more,
    }


def tagged(
    item="lager", buyer="B1", quantity=10.0, month="202209", supplier="S1", **more
) -> dict:
    line = _make_line(month, supplier, buyer, quantity * 1000)
    return {
        **line,
        "item_nm": ON_PREMISE_TEXT,
        "item": item,
        "item_qt": quantity,
        **more,
    }


def spelling(name="라거", item="lager", saw="봄", **more) -> dict:
    return {"clean_nm": name, "item_sz": 500.0, "item": item, "saw": saw, **more}


def review(name="라거", item="lager", size="500", **more) -> dict:
    return {"clean_nm": name, "item_sz": size, "item": item, **more}


def make_product(item="lager", manufacturer="Velmora", **more) -> dict:
    defaults = {
        "item_id": "BZ1",
        "group_cd": "B",
        "services": ["area", "trend", "matrix", "brand"],
        "use_yn": "Y",
    }
    packaging = {"vsl_size": 500, "vsl_type_cd": "BOTTLE", "prod_cd": "domestic"}
    return {
        "item": item,
        "mfg_nm": manufacturer,
        "brnd_nm": item,
        **defaults,
        **packaging,
        **more,
    }


def menu(name="M1", market_filter="ALL", own="OWN", service="area", **more) -> dict:
    filters = {"fltr_id1": market_filter, "fltr_id2": own, "mn_type_cd": "B"}
    return {
        "mn_id": name,
        "service_cd": service,
        **filters,
        "crtn_ym": "202001",
        "use_yn": "Y",
        **more,
    }


def rule(name, column, operator, value) -> dict:
    return {
        "fltr_id": name,
        "item_col_cd": column,
        "cnd_opr": operator,
        "cnd_val": value,
    }


def make_company(
    company_id="B1", province="나래도", city="솔시", source="master", **more
) -> dict:
    address = {
        "addr1": province,
        "addr2": city,
        "addr3d": "달동",
        "addr3r": "별로",
        "post_cd": "01234",
    }
    metadata = {
        "bldng_cnt": 1,
        "addr_type": "NEW",
        "addr_date": "202209",
        "use_yn": "Y",
    }
    return {
        "com_rgno": company_id,
        "src": source,
        "com_nm": f"{company_id} bar",
        **address,
        **metadata,
        **more,
    }


def building(building_number, index=1, **more) -> dict:
    address = {
        "sd_nm": "나래도",
        "sgg_nm": "솔시",
        "bjd_nm": "달동",
        "rd_nm": "별로",
        "zip_cd": "1234",
    }
    address_numbers = {"jibn_ma_no": 7, "jibn_sb_no": 0, "bd_ma_no": 12, "bd_sb_no": 3}
    return {
        "idx": index,
        "bd_mng_no": building_number,
        **address,
        **address_numbers,
        **more,
    }


def make_building_number(parcel: int, building_seq: int = 1) -> str:
    return f"{parcel:019d}{building_seq:06d}"


def search(search_id, address, hits, day=1, month=1) -> dict:
    searched_at = datetime(2022, month, day, tzinfo=timezone.utc)
    return {
        "search_id": search_id,
        "src_adrs": address,
        "searched_ts": searched_at,
        "hits": hits,
    }


def entry(list_name, code, code2="", val=None, seq=None) -> dict:
    return {"list_cd": list_name, "code": code, "code2": code2, "val": val, "seq": seq}


# Two beer products and the filter rules for computing the first one's market share.
TWO_BEERS = [make_product("lager"), make_product("stout", "Other")]
OWN_SHARE_RULES = [
    rule("ALL", "group_cd", "=", "B"),
    rule("OWN", "mfg_nm", "=", "Velmora"),
]
