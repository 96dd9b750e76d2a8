"""Generate keyed, format-preserving surrogates for PII entities.

Each candidate depends only on the key, the entity and the attempt number. Later attempts sample from a wider range, so
an unused surrogate can be found even if the corpus exhausts a format.
"""

import hmac
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    initcap,
    instr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from tickloom.llm.pii import detection
from tickloom.llm.pii.detection import split_chars, case_when
from tickloom.llm.pii.names import FEMALE, FEMALE_ENDINGS, MALE, SCRIPTS, Script
from tickloom.plans.frames import evaluate_once

ATTEMPTS_PER_FORMAT = 8

# First and last characters of a range of basic letters in each non-Latin script.
_LETTER_RANGES = {
    "Arabic": "بغ",
    "Cyrillic": "ая",
    "Devanagari": "कन",
    "Greek": "αρ",
    "Han": "一仿",
    "Hangul": "가곿",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
}


def _seeded_randint(seed: Column, index: Column, upper_bound: Column | int) -> Column:
    return pmod(xxhash64(seed, index), upper_bound).cast("int")


def _scramble(value: Column, seed: Column, is_hex: Column) -> Column:
    """Randomize digits and letters, preserving character class, script and case. Hex values remain valid hex."""
    latin = when(is_hex, "abcdef").otherwise(string.ascii_lowercase)

    def replace_char(character: Column, index: Column) -> Column:
        cases = [(character.rlike(r"\p{N}"), lit(string.digits))]
        for script, (first, last) in _LETTER_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            cases.append((character.rlike(rf"\p{{Is{script}}}"), lit(letters)))
        alphabet = case_when(cases, latin)
        sampled = substring(
            alphabet, _seeded_randint(seed, index, length(alphabet)) + 1, 1
        )
        return case_when(
            [
                (character.rlike(r"\p{Lu}"), upper(sampled)),
                (character.rlike(r"[\p{L}\p{N}]"), sampled),
            ],
            character,
        )

    return array_join(transform(split_chars(value), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return aggregate(
        transform(split_chars(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _fake_card_number(value: Column, scrambled: Column) -> Column:
    """Generate a card number for the same network that passes the Luhn check if and only if the original does."""
    payload = concat(
        substring(value, 1, 1), substring(scrambled, 2, length(scrambled) - 2)
    )
    return concat(
        payload,
        pmod(_luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), 10).cast(
            "string"
        ),
    )


def _iban_remainder(account: Column) -> Column:
    """Compute an account's part of the IBAN mod-97 checksum, mapping letters to 10-35 and appending six zeros."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = instr(lit(string.digits + string.ascii_uppercase), character) - 1
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(
        split_chars(concat(account, lit("000000"))), lit(0), update_remainder
    )


def _fake_iban(value: Column, scrambled: Column) -> Column:
    """Generate the check digits and account that follow the country code, preserving checksum validity."""
    account = substr(scrambled, lit(3))
    original = substr(value, lit(3))
    checksum = (
        substring(value, 1, 2).cast("int")
        + _iban_remainder(original)
        - _iban_remainder(account)
    )
    return format_string("%02d%s", pmod(checksum - 2, 97) + 2, account)


def _fake_ssn(seed: Column) -> Column:
    """Generate a structurally valid SSN: no part is zero, and the area is below 900 and not 666."""
    area = 1 + _seeded_randint(seed, lit(0), 898)
    group = 1 + _seeded_randint(seed, lit(1), 99)
    serial = 1 + _seeded_randint(seed, lit(2), 9999)
    return format_string(
        "%03d%02d%04d", area + (area >= 666).cast("int"), group, serial
    )


def _fake_phone_number(value: Column, scrambled: Column, seed: Column) -> Column:
    """Generate a phone number whose area code and exchange start with 2-9, preserving any leading trunk zero."""

    def adjust_digit(digit: Column, index: Column) -> Column:
        leading = (2 + _seeded_randint(seed, index, 8)).cast("string")
        return case_when(
            [
                ((index == 0) & value.startswith("0"), lit("0")),
                (index.isin(0, 3), leading),
            ],
            digit,
        )

    return array_join(transform(split_chars(scrambled), adjust_digit), "")


def _fake_ipv4(value: Column, seed: Column, use_full_range: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count unless `use_full_range` is true."""

    def replace_octet(octet: Column, index: Column) -> Column:
        digits = when(use_full_range, 0).otherwise(length(octet))
        return (
            lit([0, 0, 10, 100])[digits]
            + _seeded_randint(seed, index, lit([256, 10, 90, 156])[digits])
        ).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _fake_given_name(value: Column, key: str) -> Column:
    """Return the next name of the same script and gender in a keyed cycle, avoiding collisions and self-mappings."""
    successors = {}
    for pool in (
        names for script in SCRIPTS.values() for names in script.given.values()
    ):
        cycle = sorted(
            pool, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return str_to_map(lit(",".join(map(":".join, successors.items()))))[value]


def _fake_family_name(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a synthetic family name in the same script, with a suffix of the same gender."""
    is_female = value.rlike(f"(?:{'|'.join(FEMALE_ENDINGS)})$")
    indices = sequence(lit(0), 1 + floor(attempt / 2))

    def generate_name(script: Script) -> Column:
        syllables = split(lit(" ".join(script.syllables)), " ")
        stem = transform(
            indices,
            lambda index: syllables[
                _seeded_randint(seed, index, len(script.syllables))
            ],
        )
        ending = when(is_female, script.endings[FEMALE]).otherwise(script.endings[MALE])
        return concat(initcap(array_join(stem, "")), ending)

    cases = [
        (value.rlike(rf"^\p{{Is{name}}}"), generate_name(script))
        for name, script in SCRIPTS.items()
    ]
    return case_when(cases, generate_name(SCRIPTS["Latin"]))


def _fake_street_address(
    value: Column, scrambled: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a synthetic address with the same house number length and street type."""
    number = concat(
        (1 + _seeded_randint(seed, lit(-1), 9)).cast("string"),
        regexp_extract(scrambled, r"^\d(\d*)", 1),
    )
    return concat_ws(
        " ",
        number,
        _fake_family_name(value, seed, attempt),
        substring_index(value, " ", -1),
    )


def propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Return each entity's `kind` and canonical `value` with a candidate `surrogate` in the same format."""
    kind, value, seed, scrambled = map(col, ("kind", "value", "seed", "scrambled"))
    padding_level = attempt // ATTEMPTS_PER_FORMAT
    digest = sha2(concat_ws("\0", lit(key), lit(str(attempt)), kind, value), 256)
    df = entities.withColumn("seed", evaluate_once(digest))
    padded = concat(lit("00" * padding_level), value)
    # Evaluate once per value; repeating this check per character would be quadratic in the value's length.
    is_hex = (kind == detection.IPV6) | padded.rlike(r"^(?=.*\d)[0-9A-Fa-f:-]+$")
    df = df.withColumn("is_hex", evaluate_once(is_hex))
    df = df.withColumn(
        "scrambled", evaluate_once(_scramble(padded, seed, col("is_hex")))
    )

    tld_pattern = r"\.[^.]+$"
    surrogates = {
        detection.EMAIL: concat(
            regexp_replace(scrambled, tld_pattern, ""),
            regexp_extract(value, tld_pattern, 0),
        ),
        detection.IPV4: _fake_ipv4(value, seed, lit(padding_level > 0)),
        detection.CARD: _fake_card_number(value, scrambled),
        detection.IBAN: _fake_iban(value, scrambled),
        detection.SSN: scrambled if padding_level else _fake_ssn(seed),
        detection.PHONE: _fake_phone_number(value, scrambled, seed),
        detection.STREET: _fake_street_address(value, scrambled, seed, lit(attempt)),
        detection.GIVEN_NAME: _fake_given_name(value, key),
        detection.FAMILY_NAME: _fake_family_name(value, seed, lit(attempt)),
    }
    surrogate = case_when(
        [(kind == pii_kind, expr) for pii_kind, expr in surrogates.items()], scrambled
    )
    return df.select("kind", "value", surrogate.alias("surrogate"))
