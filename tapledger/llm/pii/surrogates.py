"""Generate a surrogate for each entity, avoiding collisions with other surrogates and with real values."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tapledger.llm.columns import let, total
from tapledger.llm.pii.detection import FAMILY_NAME, GIVEN_NAME, NUMBER_KINDS
from tapledger.llm.pii.lexicon import ALPHABETS, NAME_SCRIPTS, NameScript
from tapledger.operators.scaling import prepare_lookup, materialize, union_by_name

# After this many consecutive collisions, treat the format's value space as exhausted and add a character or syllable.
_ATTEMPTS_PER_WIDTH = 12
_ATTEMPTS_PER_SYLLABLE = 2

_HEXADECIMAL = {r"\d": "0123456789", r"\p{L}": "abcdef"}


def _keyed_seed(key: str, *parts: Column) -> Column:
    """Hash ``parts`` into a seed that cannot be computed or linked back to them without the key."""
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    return sha2(concat(secret, sha2(concat_ws("\0", secret, *parts), 256)), 256)


def _random_index(
    seed: Column, position: Column | int, choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(choices)).cast("int")


def _random_choice(
    options: Column | Sequence[str], seed: Column, position: Column | int
) -> Column:
    choices = (
        options if isinstance(options, Column) else split(lit(" ".join(options)), " ")
    )
    return choices[_random_index(seed, position, size(choices))]


def _select_by_script(text: Column, results: Mapping[str, Column]) -> Column:
    """Return the result for the first character class found in the text, falling back to the last entry."""
    *patterns, fallback = results
    return coalesce(
        *(when(text.rlike(pattern), results[pattern]) for pattern in patterns),
        results[fallback],
    )


def _match_case(model: Column, letter: Column) -> Column:
    return when(model != lower(model), upper(letter)).otherwise(letter)


def _randomize_chars(
    text: Column, seed: Column, alphabets: Mapping[str, str] = ALPHABETS
) -> Column:
    """Replace each letter and digit with a random one of the same script and case, preserving other characters."""

    def replace_char(char: Column, position: Column) -> Column:
        new_char = _select_by_script(
            char,
            {
                script: _random_choice(alphabets[script], seed, position)
                for script in alphabets
            },
        )
        return when(char.rlike(r"[\p{L}\p{N}]"), _match_case(char, new_char)).otherwise(
            char
        )

    return concat_ws("", transform(split(text, ""), replace_char))


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (2 - position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(
        transform(split(reverse(digits), ""), apply_weight), lambda value: value
    )
    return concat(digits, pmod(-checksum, lit(10)).cast("string"))


def _with_iban_check(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    check_digits = 98 - aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_name(
    script: NameScript, kind: Column, gender: Column, seed: Column, n_syllables: int
) -> Column:
    def select_endings(by_gender: Mapping[str, str]) -> Column:
        return coalesce(
            *(
                when(gender == label, split(lit(by_gender[label]), " "))
                for label in by_gender
            )
        )

    letters = (
        _random_choice(options, seed, i)
        for i, options in enumerate([script.consonants, script.vowels] * n_syllables)
    )
    endings = when(kind == GIVEN_NAME, select_endings(script.given_endings)).otherwise(
        select_endings(script.family_endings)
    )
    return concat(*letters, _random_choice(endings, seed, -1))


def _generate_card_number(value: Column, randomized: Column) -> Column:
    return let(
        concat(left(value, lit(1)), substr(randomized, lit(3))), _with_luhn_digit
    )


def _generate_email(value: Column, randomized: Column, key: str) -> Column:
    """Generate an address whose host depends only on the original host. Collision padding goes in the local part."""
    host = regexp_extract(value, r"@(.*)\.[^.]*$", 1)
    new_host = let(
        _keyed_seed(key, lit("host"), host), lambda seed: _randomize_chars(host, seed)
    )
    local_part = concat(
        substring_index(randomized, "@", 1), substr(randomized, length(value) + 1)
    )
    return format_string(
        "%s@%s.%s", local_part, new_host, substring_index(value, ".", -1)
    )


def _generate_ip(seed: Column, extra_bits: int) -> Column:
    first_octet = _random_index(seed, 0, 223 << extra_bits) + 1
    return concat_ws(
        ".",
        first_octet,
        *(_random_index(seed, position, 256 << extra_bits) for position in (1, 2, 3)),
    )


def propose_surrogate(
    kind: Column, value: Column, gender: Column, key: str, attempt: int
) -> Column:
    """Generate an entity's candidate surrogate for the given attempt, in the same normalized form as ``value``."""
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    n_syllables = 2 + attempt // _ATTEMPTS_PER_SYLLABLE
    template = concat(value, lit("0" * extra_width))

    def build_candidate(seed: Column, randomized: Column) -> Column:
        names = {
            script.letters: _generate_name(script, kind, gender, seed, n_syllables)
            for script in NAME_SCRIPTS
        }
        return (
            when(kind == "card", _generate_card_number(value, randomized))
            .when(
                kind.isin(*NUMBER_KINDS),
                concat(
                    _random_choice("23456789", seed, -1), substr(randomized, lit(2))
                ),
            )
            .when(
                kind == "iban",
                _with_iban_check(left(value, lit(2)), substr(randomized, lit(5))),
            )
            .when(kind == "email", _generate_email(value, randomized, key))
            .when(kind == "ip", _generate_ip(seed, extra_width))
            .when(kind.isin(GIVEN_NAME, FAMILY_NAME), _select_by_script(value, names))
            .when(
                value.rlike(r"^[\p{XDigit}:]+$"),
                _randomize_chars(template, seed, _HEXADECIMAL),
            )
            .otherwise(randomized)
        )

    seed_expr = _keyed_seed(key, kind, value, lit(str(attempt)))
    return let(
        seed_expr,
        lambda seed: let(
            _randomize_chars(template, seed),
            lambda randomized: build_candidate(seed, randomized),
        ),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity in a materialized (``kind``, ``value``, ``gender``) DataFrame.

    Each round generates a candidate for every unassigned entity. A candidate is rejected if it equals
    any entity's real value, is already assigned, or is also proposed by an entity that sorts earlier.
    """
    pending = entities
    reserved = entities.select(col("value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidate = propose_surrogate(
            col("kind"), col("value"), col("gender"), key, attempt
        )
        candidates = materialize(
            pending.select(
                candidate.alias("surrogate"), struct("kind", "value").alias("entity")
            )
        )
        collisions = reserved.join(
            prepare_lookup(candidates.select("surrogate")), "surrogate", "semi"
        )
        deduped = candidates.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        assignments.append(
            materialize(
                deduped.join(collisions, "surrogate", "anti").select(
                    "entity.*", "surrogate"
                )
            )
        )
        pending = materialize(pending.join(assignments[-1], ["kind", "value"], "anti"))
        if pending.isEmpty():
            return union_by_name(*assignments)
        reserved = reserved.union(assignments[-1].select("surrogate"))


def format_surrogate(kind: Column, written: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the separators and case of the original mention, ``written``."""
    with_separators = zip_with(
        split(written, r"[A-Z\d]"),
        split(surrogate, ""),
        lambda a, b: concat_ws("", a, b),
    )
    case_matched = zip_with(split(written, ""), split(surrogate, ""), _match_case)
    formatted_name = when(written == upper(written), upper(surrogate)).otherwise(
        initcap(surrogate)
    )
    return (
        when(kind.isin("iban", *NUMBER_KINDS), concat_ws("", with_separators))
        .when(kind.isin("email", "ipv6"), concat_ws("", case_matched))
        .when(kind.isin(GIVEN_NAME, FAMILY_NAME), formatted_name)
        .otherwise(surrogate)
    )
