"""Tests for the item dictionary, review sheets and the job that validates and applies a review."""

from dataclasses import replace

import pytest

from tapledger.errors import AlreadyFinished, ValidationError, MissingInput
from tapledger.operators import dictionary
from tapledger.operators import review as aids
from tapledger.plans import tag_review, tagging
from tapledger.plans.run import Run
from tests.rows import (
    TWO_BEERS,
    base,
    make_company,
    entry,
    make_product,
    review,
    spelling,
)
from tests.support import (
    create_df,
    read_delimited_rows,
    collect_sorted_tuples,
    write_tables,
)

PROVINCE_RETAG_PRODUCT = make_product(
    "either", retag={"provinces": ["나래도"], "item_in": "lager", "item_out": "stout"}
)


def test_most_common_barcode_and_type_count_each_supplier_once(spark):
    lines = [base(supplier="large", barcode="R9", type_cd="03")] * 5
    lines += [
        base(supplier="S1", barcode="R1", type_cd="05"),
        base(supplier="S2", barcode="R1", type_cd="04"),
    ]
    lines += [base("신상")]
    dictionary_df = create_df(spark, "item_dictionary", [spelling()])
    candidates_df = dictionary.tag_candidates(
        create_df(spark, "base_lines", lines), dictionary_df, "202210"
    )
    assert collect_sorted_tuples(
        candidates_df, "clean_nm", "amt", "barcode", "type_cd", "is_new", "saw", "wr_dt"
    ) == [
        ("라거", 700.0, "R1", "04", False, "봄", ""),
        ("신상", 100.0, "", "", True, "안봄", "202210"),
    ]


def test_sheet_validation_reports_every_error_type(spark):
    reviews = [review("a"), review("a", size="500.0"), review("b", None)]
    reviews += [review("c", "larger"), review("d", size="500ml")]
    lines_df = create_df(spark, "base_lines", [base(name) for name in "abbcd"])
    items_df = create_df(spark, "item_master", TWO_BEERS)
    findings_df = dictionary.sheet_findings(
        create_df(spark, "tag_reviews", reviews), lines_df, items_df
    )
    assert collect_sorted_tuples(
        findings_df, "check_nm", "clean_nm", "item", "cnt"
    ) == [
        ("bad_key", None, None, 1),
        ("repeated_key", "a", None, 2),
        ("row_count", None, None, 1),
        ("unknown_item", None, "", 1),
        ("unknown_item", None, "larger", 1),
        ("untagged_key", "b", None, 2),
        ("untagged_key", "d", None, 1),
    ]


def test_dictionary_merge_prefers_sheet_and_is_idempotent(spark):
    dictionary_df = create_df(
        spark, "item_dictionary", [spelling("a", "stout", "안봄"), spelling("b")]
    )
    reviews = [
        review("a", type_cd="5", amt="#####"),
        review("a", size="500.0", type_cd="05"),
    ]
    reviews += [review("c"), review("c", "stout")]
    sheet_df = create_df(spark, "tag_reviews", reviews)
    merged_df = dictionary.merge_dictionary(dictionary_df, sheet_df)
    assert collect_sorted_tuples(
        merged_df, "clean_nm", "item", "saw", "type_cd", "origin", "conflict"
    ) == [
        ("a", "lager", "봄", "05", "review", False),
        ("b", "lager", "봄", None, "kept", False),
        ("c", "lager", "봄", "", "review", True),
        ("c", "stout", "봄", "", "review", True),
    ]
    assert collect_sorted_tuples(
        dictionary.merge_dictionary(merged_df, sheet_df)
    ) == collect_sorted_tuples(merged_df)


def test_tagging_applies_dictionary_then_province_rules_then_supplier_overrides(spark):
    supplier_override = {
        "sup_rgno": "sloppy",
        "clean_nm": "vague",
        "item_sz": 500.0,
        "item": "cider",
    }
    cases = {
        "1": (base("plain"), "lager", "dictionary"),
        "2": (base("unknown"), None, "untagged"),
        "3": (base("vague", buyer="inside"), "lager", "area"),
        "4": (base("vague", buyer="no province"), "stout", "area"),
        "5": (base("vague", buyer="no master"), "either", "ambiguous"),
        "6": (base("vague", "sloppy", "inside"), "cider", "override"),
        "7": (base("plain", "sloppy", "inside"), "lager", "dictionary"),
    }
    tagged_df = dictionary.tag_lines(
        create_df(
            spark,
            "base_lines",
            [{**line, "item_no": item_no} for item_no, (line, *_) in cases.items()],
        ),
        create_df(
            spark,
            "item_dictionary",
            [spelling("plain"), spelling("vague", "either", "안봄")],
        ),
        create_df(
            spark,
            "item_master",
            [make_product("lager", sup_fix=supplier_override), PROVINCE_RETAG_PRODUCT],
        ),
        create_df(
            spark,
            "companies",
            [make_company("inside"), make_company("no province", None)],
        ),
    )
    expected = [(item_no, *outcome) for item_no, (_, *outcome) in cases.items()]
    assert collect_sorted_tuples(tagged_df, "item_no", "item", "status") == expected


def test_review_sheet_flags_minority_tag_for_barcode(spark):
    lines = [
        base(name, barcode="R1", type_cd=type_code)
        for name in "abc"
        for type_code in ("05", "01", None)
    ]
    lines += [base("d", barcode="R1"), base("d")]
    sheet_df = aids.review_sheet(
        create_df(spark, "base_lines", lines),
        create_df(
            spark,
            "item_dictionary",
            [spelling("a"), spelling("b"), spelling("c", saw="안봄")],
        ),
        dictionary.extract_sheet_tags(
            create_df(
                spark, "tag_reviews", [review("a", "cider"), review("c", "stout")]
            )
        ),
    )
    assert collect_sorted_tuples(
        sheet_df, "clean_nm", "amt", "old_new", "item", "barcode", "is_minor", "types"
    ) == [
        ("a", 300.0, "OLD", "lager", "R1", False, "01 05"),
        ("b", 300.0, "OLD", "lager", "R1", False, "01 05"),
        ("c", 300.0, "NEW", "stout", "R1", True, "01 05"),
        ("d", 200.0, "NEW", None, "", False, ""),
    ]


def test_keywords_match_literally_in_priority_order(spark):
    keywords = [
        ("a.", "dot", 2),
        ("z", "first", 1),
        ("a", "unranked", None),
        ("", "empty", 0),
        ("b", None, 0),
    ]
    control_lists_df = create_df(
        spark,
        "control_lists",
        [
            entry("keyword", keyword, val=category, seq=rank)
            for keyword, category, rank in keywords
        ],
    )
    lines_df = create_df(
        spark, "base_lines", [base(name) for name in ("a.z", "xa.", "ab", "B", "")]
    )
    category_by_name = dict(
        collect_sorted_tuples(
            aids.categorize_by_keyword(lines_df, control_lists_df),
            "clean_nm",
            "category",
        )
    )
    assert category_by_name == {
        "a.z": "first",
        "xa.": "dot",
        "ab": "unranked",
        "B": "",
        "": "",
    }


def test_review_priority_uses_first_matching_reason(spark):
    defaults = {
        "item_sz": 750.0,
        "types": "06",
        "amt": 499_999.0,
        "item": "lager",
        "old_new": "NEW",
    }
    cases = {
        "large return": ({"amt": -500_000.0, "item_sz": 500.0}, "amount"),
        "smallest reported": ({"item_sz": 330.0, "item": "malt"}, "size"),
        "라이트": ({"item": "malt"}, "name"),
        "tagged as whisky": ({"item": "malt", "types": "09"}, "whisky_item"),
        "typed as whisky": ({"types": "06 09"}, "whisky_type"),
        "just too small": ({"item_sz": 329.0, "item": None}, "default"),
        "wine": ({}, None),
    }
    rows = [
        {**defaults, **overrides, "clean_nm": name}
        for name, (overrides, _) in cases.items()
    ]
    schema = "clean_nm string, item_sz double, types string, amt double, item string, old_new string"
    sheet_df = create_df(
        spark, schema, [*rows, {**rows[0], "clean_nm": "confirmed", "old_new": "OLD"}]
    )
    priorities_df = aids.assign_review_priority(
        sheet_df,
        create_df(
            spark, "item_master", [make_product(), make_product("malt", group_cd="W")]
        ),
    )
    assert dict(collect_sorted_tuples(priorities_df, "clean_nm", "reason")) == {
        name: reason for name, (_, reason) in cases.items()
    }
    assert collect_sorted_tuples(aids.review_counts(sheet_df, priorities_df)) == [
        ("NEW", False, 1),
        ("NEW", True, 6),
        ("OLD", False, 1),
    ]


def test_manual_workload_counts_only_flagged_rows_in_manual_queues(spark):
    states = [
        ("안봄", "1", "1"),
        ("안봄", "3", "1"),
        ("안봄", "6", None),
        ("안봄", None, "1"),
        ("봄", "1", "1"),
    ]
    reviews = [
        review(saw=review_state, category_idx=queue, predict_label=flag)
        for review_state, queue, flag in states
    ]
    workload_df = aids.summarize_review_workload(
        create_df(spark, "tag_reviews", reviews)
    )
    assert collect_sorted_tuples(workload_df) == [
        ("auto", 3, "75.0%"),
        ("manual", 1, "25.0%"),
        ("total", 4, "100.0%"),
    ]


def test_review_states_are_counted_before_and_after_merge(spark):
    before_df = create_df(
        spark,
        "item_dictionary",
        [spelling("a"), spelling("b", saw="안봄"), spelling("c", saw="보류")],
    )
    after_df = create_df(
        spark, "item_dictionary", [*map(spelling, "abc"), spelling("d", saw="안봄")]
    )
    assert collect_sorted_tuples(
        dictionary.summarize_review_progress(before_df, after_df)
    ) == [
        ("보류", True, 1, 0, -1, 25, 0),
        ("봄", True, 1, 3, 2, 25, 75),
        ("안봄", False, 1, 1, 0, 25, 25),
    ]
    counts = collect_sorted_tuples(dictionary.candidate_counts(before_df))
    assert counts == [
        ("reviewed", 2, "66.7%"),
        ("total", 3, "100.0%"),
        ("unreviewed", 1, "33.3%"),
    ]


@pytest.fixture
def run(spark, tmp_path):
    lines = [base("라거"), base("라거"), base("라거생")]
    master_tables = {
        "item_master": [*TWO_BEERS, PROVINCE_RETAG_PRODUCT],
        "item_dictionary": [spelling()],
    }
    tables = write_tables(spark, tmp_path / "input", base_lines=lines, **master_tables)
    return Run(tables, str(tmp_path), "202210")


def save(run, sheet_dir, new_tag):
    path = sheet_dir / f"{new_tag}.csv"
    path.write_text(
        f"\ufeffITEM, clean_nm ,item_sz\r\nlager,라거,500\r\n{new_tag},라거생,500.0\r\n",
        encoding="utf-8",
    )
    return [tuple(row) for row in tagging.save_tags(run, str(path)).collect()]


def test_invalid_sheet_publishes_nothing_and_corrected_sheet_succeeds(run, tmp_path):
    assert save(run, tmp_path, "typo") == [
        ("checks", "fail", 0),
        ("merge", "skipped", 0),
        ("tag", "skipped", 0),
    ]
    assert not any(
        run.finished_months(name)
        for name in ("tag_reviews", "item_dictionary", "tagged_lines")
    )
    assert collect_sorted_tuples(run.read("sheet_findings"), "check_nm", "item") == [
        ("unknown_item", "typo")
    ]

    assert save(run, tmp_path, "stout") == [
        ("checks", "success", 2),
        ("merge", "success", 2),
        ("tag", "success", 3),
    ]
    assert collect_sorted_tuples(run.read("tagged_lines"), "item") == [
        ("lager",),
        ("lager",),
        ("stout",),
    ]


def test_ambiguous_lines_block_publishing_until_dictionary_is_corrected(run, tmp_path):
    assert save(run, tmp_path, "either")[2] == ("tag", "fail", 0)
    with pytest.raises(ValidationError, match="ambiguous"):
        tagging.tag_lines(run)
    assert not run.finished_months("tagged_lines")

    (tmp_path / "fix.csv").write_text(
        "clean_nm,item_sz,item\n라거생,500,stout\n", encoding="utf-8"
    )
    tagging.correct_dictionary(run, str(tmp_path / "fix.csv"))
    assert save(run, tmp_path, "either")[2] == ("tag", "success", 3)


def test_read_tag_sheet_raises_on_missing_file_or_required_columns(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("clean_nm,tag\na,b\n")
    with pytest.raises(MissingInput, match="item_sz, item"):
        tagging.read_tag_sheet(spark, str(tmp_path / "sheet.csv"))
    with pytest.raises(MissingInput, match="no tag sheet"):
        tagging.read_tag_sheet(spark, str(tmp_path / "elsewhere.csv"))


def test_paper_feed_reuses_existing_dictionary_and_runs_only_tag_step(spark, run):
    paper_run = replace(run, feed="inv")
    with pytest.raises(MissingInput):
        tagging.carry_dictionary_over(paper_run)

    august_run = run.for_months("202208")
    august_run.publish(
        "item_dictionary",
        lambda: create_df(spark, "item_dictionary", [spelling(item="lager")]),
    )
    august_run.publish(
        "corrected_dictionary",
        lambda: create_df(spark, "item_dictionary", [spelling(item="stout")]),
    )
    assert collect_sorted_tuples(
        tagging.carry_dictionary_over(paper_run), "source_ym", "corrected", "item"
    ) == [("202208", True, "stout")]
    with pytest.raises(AlreadyFinished):
        tagging.carry_dictionary_over(paper_run)

    assert collect_sorted_tuples(tagging.save_tags(paper_run)) == [
        ("tag", "success", 3)
    ]
    assert collect_sorted_tuples(paper_run.read("tagged_lines"), "item") == [
        (None,),
        ("stout",),
        ("stout",),
    ]


def test_review_worksheet_includes_proposed_tags(run, tmp_path):
    tag_review.propose_tags(run)
    tag_review.prioritise_review(run)
    header, row = read_delimited_rows(tmp_path / "sheets/review_worksheet")
    assert {"clean_nm": "라거생", "item": "lager", "reason": "size"}.items() <= dict(
        zip(header, row)
    ).items()


def test_review_aids_include_fuzzy_match_for_new_spelling(run):
    assert collect_sorted_tuples(tag_review.prepare_review_aids(run)) == [
        ("라거생", 500.0, "라거", "lager", 0.5)
    ]
