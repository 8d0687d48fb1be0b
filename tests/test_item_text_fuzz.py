"""Fuzz tests comparing the item text rules with pure Python reference implementations on synthetic malformed input."""

import re
from random import Random

import pytest

from tapledger.functions import item_text
from tests.support import evaluate_column_function

CODES = (
    [";"] * 8
    + [":"] * 3
    + [
        ",",
        "03",
        "03",
        "3",
        "01",
        "02",
        "05",
        "13",
        "14",
        "0",
        "2000000000001",
        "1234567890",
    ]
)
WORDS = [
    "가정",
    "유흥용",
    "(가)",
    "(|)",
    "RFID",
    "rfid",
    "RF",
    "ID",
    "라거",
    "ß",
    "㎖",
    "ℓ",
    "l",
    "리",
    "生",
    "😀",
    "１",
    "*6",
]
SPECIAL_CHARS = list("  \t\n\r\x0b\x85\u3000\u2028-/()[>\"'\\.%★")


def find_matches(pattern, text):
    return re.findall(pattern, text, re.ASCII)


def delete(pattern, text):
    return re.sub(pattern, "", text, flags=re.ASCII)


def is_loose_notation(text):
    separator = (
        ";" if 1 <= text.count(";") <= 6 else ":" if text.count(":") in (2, 3) else None
    )
    if separator is None:
        return False
    first_field = text.split(separator)[0]
    digit_count = len(find_matches("[0-9]", first_field))
    return first_field == "" or (
        digit_count >= 10 and 3 * digit_count > 10 * (len(first_field) - digit_count)
    )


def channel_class(text):
    text = text.replace(":", ";").replace(" ", "")
    fields = text.split(";")
    if len(fields) != 4:
        return "N" if ";03;" not in text else "Y2" if len(fields) < 4 else "Y3"
    if find_matches(
        "0[124];[0-9]{0,2};",
        text if fields[0] in ("01", "02", "03", "04") else text.partition(";")[2],
    ):
        return "N"
    has_no_channel = max(map(len, fields[1:3])) <= 2 and not set(fields[1]) & set(
        "03()"
    )
    return "N1" if has_no_channel and "가정" in fields[3] else "Y1"


def product_text(text):
    fields = text.rstrip(";").split(";")
    if len(fields) in (3, 4):
        return fields[-1]
    delimited_text = re.sub(
        "[0-9]{10,}[:;,]|((0?[1-9]|1[0-3])?[:;,])+", "//", delete("[- \u3000]", text)
    )
    return next(
        (
            token
            for token in delimited_text.split("//")
            if find_matches("[^0-9]", token)
        ),
        None,
    )


def barcode(text):
    codes = find_matches("([0-9]{13})[:;,]", delete("[- \t]", text))
    return "R" + " ".join(codes) if codes else None


def liquor_type(text):
    text = text if ";" in text else text.replace(":", ";")
    codes = find_matches(
        "([0-9]{1,2});", delete("[0-9]{3,}[:;,]", delete("[ \t]", text))
    )
    return codes[-1].zfill(2) if codes and 1 <= int(codes[-1]) <= 13 else None


def clean_name(text):
    noise_pattern = r"[★☆▲!#$*/@_+~`^&=?\\-]|\(?RFID\)?|\(?(유흥|가정|일반|할인|면세)용?\)?|\([유가일할|]\)"
    text = delete(
        rf"{noise_pattern}|\A\s+|\s+\Z",
        text.translate(str.maketrans("[{<]}>", "((()))")),
    )
    text = text.translate(
        str.maketrans("˚ℓ入本大中小紙生", "도L입본대중소지생", "\u3000")
    ).replace("㎖", "ML")
    text = re.sub(r"\s+", " ", text.replace("RFID", ""), flags=re.ASCII).upper()
    return (
        delete("['\"()]", text.lstrip("'\"():.%")).replace("RFID", "").replace(" ", "")
        if text
        else None
    )


def size_in_ml(text):
    text = text.upper().translate(str.maketrans("리ℓ,", "LL.", " "))
    numbers = find_matches(
        r"[0-9]*\.?[0-9]+", delete("-[0-9]+", delete(r"\*[0-9]+", text))
    )
    if not numbers:
        return None
    size = float(numbers[0])
    return size * 1000 if find_matches("[0-9]L", text) or size <= 30 else size


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    alphabets = [
        CODES * 3 + WORDS + SPECIAL_CHARS,
        WORDS + SPECIAL_CHARS + ["0", "5", "750", ","],
    ]
    return sorted(
        {
            "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(12)))
            for _ in range(30_000)
        }
    )


@pytest.mark.parametrize(
    "plain",
    [
        is_loose_notation,
        channel_class,
        product_text,
        barcode,
        liquor_type,
        clean_name,
        size_in_ml,
    ],
    ids=lambda reference_fn: reference_fn.__name__,
)
def test_spark_expression_matches_python_reference(spark, texts, plain):
    actual = evaluate_column_function(
        spark, getattr(item_text, plain.__name__), "string", texts
    )
    assert [
        (text, result) for text, result in zip(texts, actual) if result != plain(text)
    ] == []
