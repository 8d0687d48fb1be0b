"""Declared schemas of the input tables."""

_PARTY_FIELDS = "sup_rgno string, sup_nm string, sup_addr string, byr_rgno string, byr_nm string, byr_addr string"
_AMOUNT_FIELDS = "item_up double, sup_amt double, tax_amt double"

SCHEMAS = {
    "invoice_lines": (
        f"iss_id string, item_no string, feed string, wr_dt string, iss_dt string, {_PARTY_FIELDS}, "
        f"item_nm string, item_sz string, item_qt string, {_AMOUNT_FIELDS}, rcv_ts timestamp"
    ),
    "base_lines": (
        f"iss_id string, item_no string, wr_dt string, iss_dt string, {_PARTY_FIELDS}, "
        f"clean_nm string, item_sz double, barcode string, type_cd string, item_qt double, {_AMOUNT_FIELDS}"
    ),
    "tagged_lines": (
        "iss_id string, item_no string, wr_dt string, iss_dt string, sup_rgno string, byr_rgno string, "
        f"item_nm string, item string, item_qt double, {_AMOUNT_FIELDS}"
    ),
    "item_dictionary": (
        "clean_nm string, item_sz double, item string, saw string, wr_dt string, barcode string, "
        "type_cd string, item_up double, amt double"
    ),
    "tag_reviews": (
        "clean_nm string, item_sz string, item string, saw string, wr_dt string, barcode string, "
        "type_cd string, item_up string, amt string, category_idx string, predict_label string"
    ),
    "item_master": (
        "item string, item_id string, group_cd string, services array<string>, vsl_size int, "
        "vsl_type_cd string, prod_cd string, sj_type_cd string, mfg_nm string, dist_nm string, "
        "brnd_nm string, mkt_ctgy_nm string, tier_nm string, mkt_cd string, "
        "retag struct<provinces: array<string>, item_in: string, item_out: string>, "
        "sup_fix struct<sup_rgno: string, clean_nm: string, item_sz: double, item: string>, use_yn string"
    ),
    "menus": (
        "mn_id string, service_cd string, mn_nm string, mn_type_cd string, fltr_id1 string, "
        "fltr_id2 string, crtn_ym string, sup_yn string, sum_of array<string>, use_yn string"
    ),
    "filter_rules": "fltr_id string, item_col_cd string, cnd_opr string, cnd_val string, fltr_desc string",
    "companies": (
        "com_rgno string, src string, com_nm string, addr1 string, addr2 string, addr3d string, "
        "addr3r string, dnum string, rnum string, post_cd string, bldng_cnt int, addr_type string, "
        "addr_date string, use_yn string"
    ),
    "buildings": (
        "idx bigint, bd_mng_no string, sd_nm string, sgg_nm string, bjd_nm string, jibn_ma_no int, "
        "jibn_sb_no int, rd_nm string, bd_ma_no int, bd_sb_no int, zip_cd string, updt_time timestamp"
    ),
    "address_searches": "search_id bigint, src_adrs string, searched_ts timestamp, hits array<string>",
    "control_lists": "list_cd string, code string, code2 string, val string, seq int",
}
