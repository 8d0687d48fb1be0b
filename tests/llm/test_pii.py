"""Test PII replacement with surrogate values. All names, numbers, addresses and keys here are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tapledger.errors import BadArgument
from tapledger.llm.pii import replace_personal_data, surrogates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_tuples

# Maps each input text to the regex it must match after PII replacement.
EXPECTED_PII_PATTERNS = {
    "mail Jo.Doe42@Mail3.example.com.": r"mail ([A-Z][a-z]\.[A-Z][a-z]{2}\d\d)@([A-Z][a-z]{3}\d\.[a-z]{7})\.com\.",
    "иван@почта.рф": r"([а-я]{4})@([а-я]{5})\.рф",
    "+1 (212) 555-0142 203.0.113.7!!": r"\+1 (\(\d{3}\) \d{3}-\d{4}) ((?:\d{1,3}\.){3}\d{1,3})!!",
    "call 212.555.0142 or +49 30 5550142": r"call (\d{3}\.\d{3}\.\d{4}) or \+49 (\d\d \d{7})",
    "4000 1234 5678 9010, 4000123456789010$$$": r"(4\d{3} \d{4} \d{4} \d{4}), (4\d{15})\$\$\$",
    "id 078-05-1120": r"id (\d{3}-\d\d-\d{4})",
    'TOKEN = "00FF00FF00FF00FF00FF" ghp_Test0Test0Test0Test0': r'TOKEN = "([0-9A-F]{20})" ghp_((?:[A-Z][a-z]{3}\d){4})',
    "Anna Berger met Mr. O'Neill. BERGER and Anna left.": r"(\w+a) (\w+) met Mr\. (\w+)\. ([A-Z]+) and (\w+a) left\.",
    "Peter J. Berger": r"([A-Z][a-z]+(?:no|rick|mund|lius|bert)) J\. (\w+)",
    "Ольга Петрова и Иван Петров": r"([А-Я][а-я]+[ая]) ([А-Я][а-я]+[ая]) и ([А-Я][а-я]+[нрв]) ([А-Я][а-я]+[внй])",
    "GB00 TEST 0000 1111 2222 33 THEN GB00TEST00001111222233": r"(GB\d\d [A-Z]{4}(?: \d{4}){3} \d\d) THEN (GB\w{20})",
    "from 2001:DB8::7:1A2B, at 12:30:45": r"from (\d{4}:[A-F]{2}\d::\d:\d[A-F]\d[A-F]), at 12:30:45",
}
NON_PII_TEXTS = [
    "Anna went to Berger Street.",
    "Version 1.2.3.4.5 of 2020-01-15 costs 1,234.50.",
    "The secret: patience.",
]


@pytest.fixture(scope="module")
def rows(spark):
    input_rows = [
        *enumerate([*EXPECTED_PII_PATTERNS, *NON_PII_TEXTS]),
        *EDGE_CASE_ROWS,
        (None, f"{LONG_TEXT} jo.doe42@mail3.example.com"),
    ]
    input_rows += [(50, "x@mail3.example.com")] * 2
    return replace_personal_data(
        with_conflicting_columns(documents(spark, input_rows)), "test key"
    ).collect()


@pytest.fixture(scope="module")
def replaced(rows):
    """Return the surrogates generated for each text in ``EXPECTED_PII_PATTERNS``."""
    text_by_id = {row.doc_id: row.text for row in rows}
    matches = [
        re.fullmatch(pattern, text_by_id[doc_id])
        for doc_id, pattern in enumerate(EXPECTED_PII_PATTERNS.values())
    ]
    assert all(matches), [
        text_by_id[doc_id] for doc_id, match in enumerate(matches) if not match
    ]
    return [match.groups() for match in matches]


def test_surrogates_change_value_but_preserve_type_script_gender_and_format(replaced):
    assert not [
        surrogate
        for text, doc_surrogates in zip(EXPECTED_PII_PATTERNS, replaced)
        for surrogate in doc_surrogates
        if surrogate in text
    ]


def test_card_and_iban_surrogates_have_valid_check_digits(replaced):
    weighted_digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(replaced[4][1]))
    ]
    assert sum(digit // 10 + digit % 10 for digit in weighted_digits) % 10 == 0
    formatted_iban, iban = replaced[10]
    assert formatted_iban.replace(" ", "") == iban
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_entity_variants_map_to_same_surrogate(rows, replaced):
    assert re.findall(r"\d", replaced[2][0]) == re.findall(r"\d", replaced[3][0])
    assert replaced[4][0].replace(" ", "") == replaced[4][1]
    first_name, surname, other_surname, uppercase_surname, repeated_first_name = (
        replaced[7]
    )
    assert (repeated_first_name, uppercase_surname, replaced[8][1]) == (
        first_name,
        surname.upper(),
        surname,
    ) and other_surname != surname
    email = "@".join(replaced[0]).lower() + ".com"
    assert f"{LONG_TEXT} {email}" in [row.text for row in rows]
    assert [row.text[2:] for row in rows if row.doc_id == 50] == [
        email.partition("@")[2]
    ] * 2


def test_texts_without_pii_are_unchanged(rows):
    unchanged_texts = Counter(row.text for row in rows if not row.replacements)
    assert unchanged_texts == Counter(
        [*NON_PII_TEXTS, *(text for _, text in EDGE_CASE_ROWS)]
    )
    for row in rows:
        assert_extra_columns_preserved(row, "replacements")


def test_replacements_are_listed_in_order(rows, replaced):
    [replacements] = [row.replacements for row in rows if row.doc_id == 2]
    assert [tuple(replacement) for replacement in replacements] == list(
        zip(["phone", "ip"], replaced[2])
    )


def test_resolves_collisions_when_value_space_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_ATTEMPTS_PER_WIDTH", 1)
    original_values = [str(number) for number in range(20, 75)]
    entities = create_df(
        spark,
        "kind string, value string, gender string",
        [("phone", value, "unknown") for value in original_values],
    )
    surrogate_by_value = dict(
        collect_sorted_tuples(
            surrogates.assign_surrogates(entities, "test key"), "value", "surrogate"
        )
    )
    assert list(surrogate_by_value) == original_values and len(
        {*surrogate_by_value.values(), *original_values}
    ) == 2 * len(original_values)
    assert min(map(len, surrogate_by_value.values())) == 2


def test_surrogates_are_deterministic_per_key(spark):
    entity = lit("phone"), lit("2125550142"), lit("unknown")
    baseline, with_same_key, with_other_key = (
        spark.range(1)
        .select(*(surrogates.propose_surrogate(*entity, key, 0) for key in "aab"))
        .first()
    )
    assert baseline == with_same_key != with_other_key


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert replace_personal_data(documents(spark, []), "test key").collect() == []
    with pytest.raises(BadArgument):
        replace_personal_data(documents(spark, []), "")
