"""Tests for the item text parsing rules, using synthetic inputs."""

import pytest

from tapledger.functions import item_text
from tests.support import evaluate_column_function

BARCODE = "2000000000001"

RULES = {
    item_text.has_notation: {
        "8801;03;02;x": True,
        "a::b": True,
        "8801234567;x": True,
        "880123456;x": False,
        "a;123;b": False,
        "red widget": False,
    },
    item_text.is_loose_notation: {
        ";x": True,
        "1234567890;x": True,
        "123456789;x": False,
        "12-345-67890;x": True,
        "12-345-678-90;x": False,
        "ab1234567890:03:x": True,
        "1234567890:x": False,
        "1234567890;;;;;;;": False,
        "１２３４５６７８９０;x": False,
        None: False,
    },
    item_text.is_strict_notation: {
        f"{BARCODE} ; 03 ; 05 ; x": True,
        f"\t{BARCODE}::05x": True,
        f"{BARCODE};03:05x": False,
        f"{BARCODE};03;05": False,
        f"{BARCODE};03;055x": False,
        ";03;x": True,
        "\x0b;03;x": False,
        ";\x0b03;05x": True,
    },
    item_text.channel_class: {
        "8801;03;01;a": "Y1",
        "8801 : 01 : 01 : a": "N",
        "8801;902;;a": "N",
        "01;05;x;a": "N",
        "801;05;x;a": "Y1",
        "8801;;01;가정a": "N1",
        "8801;3;01;가정a": "Y1",
        "가정;;01;a": "Y1",
        "a;03;b": "Y2",
        "a;b;03;c;d": "Y3",
        "a;b;04;c;d": "N",
        "": "N",
    },
    item_text.states_on_premise: {
        "1:3:05:a": True,
        "1;03;5a": True,
        "1;;05;a(유흥)": True,
        "1;;05;a\n유흥": False,
        "1;;05;a": False,
    },
    item_text.product_text: {
        "8801;03;a": "a",
        "8801;03;01;a b;;": "a b",
        f"{BARCODE}:03:05:라 거-1": "라거1",
        "1;2;3;4;라거;스타우트": "라거",
        f"{BARCODE}:03:500": None,
        "": None,
    },
    item_text.without_first_field: {"1:03,05;a;;": "03;05;a", "a;": "", "a": ""},
    item_text.barcode: {
        f"{BARCODE};03;a": f"R{BARCODE}",
        f"200-000 0000001,{BARCODE}:a": f"R{BARCODE} {BARCODE}",
        f"9{BARCODE};a": f"R{BARCODE}",
        BARCODE: None,
        "123;a": None,
    },
    item_text.liquor_type: {
        f"{BARCODE};03;2;a": "02",
        f"{BARCODE}:03:13:a": "13",
        f"{BARCODE};03;77;a": None,
        f"{BARCODE};03;00;a": None,
        f"{BARCODE};03;;a": "03",
        f"{BARCODE};a:05:": None,
    },
    item_text.clean_name: {
        " ★lager [500㎖] (유흥용) ": "LAGER500ML",
        "生맥주 20ℓ(RFID)": "생맥주20L",
        "'%.a.b'": "A.B",
        "r(f)id a": "A",
        "straße\u300017˚": "STRASSE17도",
        " (가)★ ": None,
        "(가) ★": "",
        "()": "",
        "a" * 5000 + " b": "A" * 5000 + "B",
        None: None,
    },
    item_text.size_in_ml: {
        "500ml*20": 500.0,
        "1,6ℓ": 1600.0,
        "50리터": 50000.0,
        "20": 20000.0,
        "31": 31.0,
        "-20 360": None,
        ".5l": 500.0,
        "BOX": None,
        None: None,
    },
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_text_rule(spark, rule):
    texts = list(RULES[rule])
    assert (
        dict(zip(texts, evaluate_column_function(spark, rule, "string", texts)))
        == RULES[rule]
    )


def test_signed_quantity_uses_sign_of_amount(spark):
    inputs = [
        ("1,000", -5.0),
        ("-3", 5.0),
        ("6병", None),
        ("1.2.3", 1.0),
        ("병", 1.0),
        (None, 1.0),
    ]
    assert evaluate_column_function(
        spark, item_text.signed_quantity, "string, double", inputs
    ) == [-1000.0, 3.0, 6.0, None, None, None]
