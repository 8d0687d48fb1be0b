"""Detect PII mentions in text and normalize each to the canonical value that identifies its entity."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tapledger.llm.columns import let, make_struct
from tapledger.llm.pii.lexicon import GIVEN_NAMES, TITLES, UNKNOWN

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
NUMBER_KINDS = ("card", "national_id", "phone")


@dataclass(frozen=True)
class EntityFormat:
    """Regexes for one entity format: a ``cue`` prefix that is preserved, followed by the ``value`` to replace."""

    kind: str
    cue: str
    value: str

    @property
    def pattern(self) -> str:
        return f"(?:{self.cue})(?:{self.value})"


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_IBAN_START = (
    r"(?=[A-Z]{2}\d)(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE)\d\d"
)
_HAS_DIGIT = r"(?=[\w+/-]{0,64}\d)"
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}["']?"""

# The first matching format takes precedence. All quantifiers are bounded or possessive, so matching takes linear time.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    EntityFormat("secret", _SECRET_LABEL, _HAS_DIGIT + r"[\w+/-]{8,}+"),
    EntityFormat(
        "secret", "AKIA|gh[pousr]_|sk[-_]|xox[abp]-", _HAS_DIGIT + r"[\w-]{16,}+"
    ),
    EntityFormat("ip", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        "",
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
    ),
    EntityFormat(
        "iban",
        "",
        _IBAN_START
        + r"(?:[A-Z\d]{11,30}+| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
    ),
    EntityFormat(
        "card", "", r"\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityFormat("national_id", "", r"\d{3}-\d{2}-\d{4}|\d{6}-[1-8]\d{6}"),
    EntityFormat(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3,4}[.-]\d{4}|\d{3} \d{3} \d{4}",
    ),
    EntityFormat(
        "phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\(?\d(?:\)?[ -]?\d){6,11}(?!\.\d)"
    ),
)


def _regex_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


def _with_word_boundaries(*patterns: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}]){_regex_alternation(patterns)}(?![\p{{L}}\p{{N}}])"


_NAME = r"(?:[DO]['’])?\p{Lu}\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+)?"
_TITLE = rf"{_regex_alternation(chain(*TITLES.values()))}\.? "
_KNOWN_GIVEN_NAME = rf"(?=\p{{Lu}}\p{{Ll}}{{1,20}}+ \p{{Lu}}){_regex_alternation(chain(*GIVEN_NAMES.values()))}"
_PERSON = rf"{_TITLE}{_NAME}(?: {_NAME})?|{_KNOWN_GIVEN_NAME} (?:{_KNOWN_GIVEN_NAME} |\p{{Lu}}\. )?{_NAME}"

ENTITY_PATTERN = _with_word_boundaries(
    *(fmt.pattern for fmt in ENTITY_FORMATS), _PERSON
)
"""Matches PII that needs no document context: any entity format, a full name, or a name after a title."""

ENTITY_OR_NAME_PATTERN = _with_word_boundaries(
    *(fmt.pattern for fmt in ENTITY_FORMATS), _NAME, r"\p{Lu}{2,40}+"
)
"""Matches any entity format, or any single word that could name a person identified elsewhere in the text."""


def has_entity(text: Column) -> Column:
    """Check whether the text matches :data:`ENTITY_PATTERN`. Cheap prefilters run first, since most texts have no PII.

    Every entity format contains a digit, colon or at sign, and no person mention starts with a space or a-z.
    """
    has_format = text.rlike(f"[{string.digits}:@]") & text.rlike(
        _with_word_boundaries(*(fmt.pattern for fmt in ENTITY_FORMATS))
    )
    return has_format | text.rlike(
        f"(?![ {string.ascii_lowercase}]){_with_word_boundaries(_PERSON)}"
    )


def _lookup_gender(word: Column, words_by_gender: Mapping[str, list[str]]) -> Column:
    return coalesce(
        *(when(word.isin(words), gender) for gender, words in words_by_gender.items())
    )


def names_in(mention: Column) -> Column:
    """Extract ``kind``, lowercase ``value`` and ``gender`` for each person name in an :data:`ENTITY_PATTERN` match."""

    def annotate_names(names: Column) -> Column:
        title = regexp_extract(mention, r"^\p{L}+", 0)
        gender = coalesce(
            _lookup_gender(names[0], GIVEN_NAMES),
            _lookup_gender(title, TITLES),
            lit(UNKNOWN),
        )

        def to_name_struct(word: Column, index: Column) -> Column:
            kind = when(index == size(names) - 1, FAMILY_NAME).otherwise(GIVEN_NAME)
            return make_struct(kind=kind, value=lower(word), gender=gender)

        return transform(names, to_name_struct)

    words = split(regexp_replace(mention, rf"^{_TITLE}|\p{{Lu}}\. ", ""), " ")
    return when(
        mention.rlike(f"^(?:{_PERSON})$"), let(words, annotate_names)
    ).otherwise(array())


def parse_mention(mention: Column) -> Column:
    """Parse a mention into its ``kind``, ``cue`` prefix, remaining raw text (``written``) and normalized ``value``.

    A word that matches no entity format gets a null kind, since identifying it as a name requires document context.
    """

    def parse_format(fmt: EntityFormat) -> Column:
        cue = regexp_extract(mention, f"^({fmt.cue})(?:{fmt.value})$", 1)
        raw_value = substr(mention, length(cue) + 1)
        if fmt.kind in NUMBER_KINDS:
            value = regexp_replace(raw_value, r"\D", "")
        elif fmt.kind == "ip":
            value = regexp_replace(raw_value, r"\b0+(?=\d)", "")
        elif fmt.kind == "iban":
            value = replace(raw_value, lit(" "))
        else:
            value = raw_value if fmt.kind == "secret" else lower(raw_value)
        parsed = make_struct(
            kind=lit(fmt.kind), cue=cue, written=raw_value, value=value
        )
        return when(mention.rlike(f"^{fmt.pattern}$"), parsed)

    fallback = make_struct(
        kind=lit(None).cast("string"),
        cue=lit(""),
        written=mention,
        value=lower(mention),
    )
    return coalesce(*map(parse_format, ENTITY_FORMATS), fallback)
