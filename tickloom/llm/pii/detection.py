"""Detect PII mentions in text and normalize each one to a canonical entity value."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    upper,
    when,
    zip_with,
)

from tickloom.llm.pii.names import PARTICLES, SCRIPTS, TITLES

EMAIL = "email"
IPV4 = "ipv4"
IPV6 = "ipv6"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
IBAN = "iban"
STREET = "street"
SECRET = "secret"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
# Access key prefixes used by well-known services.
_SECRET_PREFIXES = "AKIA AIza gho_ ghp_ ghs_ ghu_ github_pat_ glpat- sk- sk_live_ sk_test_ xoxa- xoxb- xoxp-".split()
_SECRET_PREFIX = f"(?:{'|'.join(_SECRET_PREFIXES)})"
# Street suffixes in English addresses.
_STREET_TYPES = "Ave Avenue Blvd Boulevard Lane Rd Road Street Terrace".split()

# Regex for each PII kind. If several match, the first takes precedence.
PII_PATTERNS = {
    EMAIL: r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}.-]{1,253}\.\p{L}{2,24}",
    IPV4: rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    IPV6: rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}",
    CARD: r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    SSN: r"\d{3}-\d{2}-\d{4}",
    PHONE: r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
    IBAN: r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    STREET: rf"[1-9]\d{{0,4}}+(?: \p{{Lu}}\p{{Ll}}{{1,40}}+){{1,3}}? (?:{'|'.join(_STREET_TYPES)})",
    SECRET: rf"{_SECRET_PREFIX}[\w-]{{16,}}+",
}

# Treat any long value assigned to a name such as "password" or "token" as a secret.
_ASSIGNED_SECRET = r"""(?<=(?i:key|passwd|password|secret|token)["']? ?[:=] ?["']?)[\w+/-][\w+/.-]{6,}[\w+/-]"""
# Cheap prefilters that skip the full patterns for plain texts and plain words. Neither has false negatives: every
# structured mention contains a digit, an @, a colon or an issuer prefix, or follows an assignment.
_PII_MARKERS = *"0123456789@:=", *_SECRET_PREFIXES
_CANDIDATE_LOOKAHEAD = (
    rf"""(?=[^\s\d@:]{{0,64}}+[\d@:]|{_SECRET_PREFIX}|(?<=["':=])|(?<=[:=] ))"""
)
_STRUCTURED_PII = rf"(?<![A-Za-z0-9]){_CANDIDATE_LOOKAHEAD}(?:{'|'.join(PII_PATTERNS.values())}|{_ASSIGNED_SECRET})(?![A-Za-z0-9])"

_GIVEN_NAMES = [
    name
    for script in SCRIPTS.values()
    for names in script.given.values()
    for name in names
]
_NAME_WORD = r"(?:O'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?+(?![\p{L}\p{N}])"
_TITLE = f"(?:{'|'.join(TITLES)})"
# Up to two initials or particles. A lookbehind cannot contain a counted group, so the pattern is repeated instead.
_INFIX = 2 * rf"(?:(?:\p{{Lu}}\.|{'|'.join(PARTICLES)}) )?"
_AFTER_TITLE = rf"(?<=(?<!\p{{L}}){_TITLE}\.? {_INFIX})(?!{_TITLE}[. ]){_NAME_WORD}(?: {_INFIX}{_NAME_WORD})?"
_FORENAMES = rf"(?:({'|'.join(_GIVEN_NAMES)}) (?!\1(?!\p{{L}}))){{1,2}}"
_FULL_NAME = rf"(?={_NAME_WORD} {_INFIX}\p{{Lu}}){_FORENAMES}{_INFIX}{_NAME_WORD}"
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}])(?:{_FULL_NAME}|{_AFTER_TITLE})"

# Non-identifying prefixes that are preserved when a mention is replaced.
_PREFIX_PATTERNS = {
    PHONE: r"\+[17]|\+\d{2,3}(?=[ .(-])|\+\d\d|1(?=[ .(-])",
    IBAN: "[A-Z]{2}",
    SECRET: _SECRET_PREFIX,
}
_KINDS_WITH_SEPARATORS = CARD, SSN, PHONE, IBAN
_CASE_INSENSITIVE_KINDS = EMAIL, IPV6


def case_when(cases: list[tuple[Column, Column]], default: Column) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    return reduce(lambda expr, case: expr.when(*case), cases, F).otherwise(default)


def split_chars(text: Column) -> Column:
    """Split text into an array of strings, one per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with `segments`."""
    return array_join(
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
        "",
    )


def extract_name_words(text: Column) -> Column:
    """Return the distinct, pipe-delimited words of names that follow a title or start with a known given name.

    Initials and particles are excluded because they do not identify anyone on their own.
    """
    person_names = array_join(regexp_extract_all(text, lit(_PERSON), 0), " ")
    words = array_distinct(regexp_extract_all(person_names, lit(_NAME_WORD), 0))
    return array_join(sort_array(words, asc=False), "|")


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and each word from `extract_name_words`, even outside a full name."""
    with_names = concat(
        lit(_STRUCTURED_PII + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"),
        names,
        lit(r")(?![\p{L}\p{N}])"),
    )
    return when(names == "", _STRUCTURED_PII).otherwise(with_names)


def extract_mentions(text: Column, names: Column) -> Column:
    """Return all `mention_pattern` matches in order, or null if the prefilter rules out any match."""
    may_contain_pii = reduce(
        lambda acc, marker: acc | text.contains(marker), _PII_MARKERS, names != ""
    )
    return when(may_contain_pii, regexp_extract_all(text, mention_pattern(names), 0))


def classify_mention(mention: Column) -> Column:
    """Return the PII kind of a mention."""
    cases = [
        (mention.rlike(f"^(?:{pattern})$"), lit(kind))
        for kind, pattern in PII_PATTERNS.items()
    ]
    cases += [
        (mention.isin(_GIVEN_NAMES), lit(GIVEN_NAME)),
        (mention.rlike(f"^{_NAME_WORD}$"), lit(FAMILY_NAME)),
    ]
    return case_when(cases, lit(SECRET))


def extract_prefix(mention: Column, kind: Column) -> Column:
    """Return a mention's country code or issuer prefix, or an empty string if it has none."""
    cases = [
        (kind == pii_kind, regexp_extract(mention, f"^(?:{pattern})(?=.)", 0))
        for pii_kind, pattern in _PREFIX_PATTERNS.items()
    ]
    return case_when(cases, lit(""))


def canonicalize(body: Column, kind: Column) -> Column:
    """Normalize the text after a mention's prefix: strip number separators and lowercase email and IPv6 addresses."""
    cases = [
        (kind.isin(*_KINDS_WITH_SEPARATORS), regexp_replace(body, "[^0-9A-Z]", "")),
        (kind.isin(*_CASE_INSENSITIVE_KINDS), lower(body)),
    ]
    return case_when(cases, body)


def restore_format(body: Column, kind: Column, value: Column) -> Column:
    """Apply the original mention's separators or letter case to a canonical value."""

    def match_case(original: Column, char: Column) -> Column:
        return when(original != lower(original), upper(char)).otherwise(char)

    with_separators = interleave(split(body, "[0-9A-Z]", -1), split_chars(value))
    with_case = array_join(
        zip_with(split_chars(body), split_chars(value), match_case), ""
    )
    return case_when(
        [
            (kind.isin(*_KINDS_WITH_SEPARATORS), with_separators),
            (kind.isin(*_CASE_INSENSITIVE_KINDS), with_case),
        ],
        value,
    )
