"""Supported PII kinds, with the regexes and word lists used by their labelers.

Patterns are Java regular expressions. They use possessive quantifiers and leading boundary checks,
so matching takes linear time and constant stack space even on long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Common given and family names in English, Spanish, French and German.
_GIVEN_NAMES = (
    "Alice|Ana|Andrew|Anna|Anne|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|"
    "Emma|Hans|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|"
    "Marie|Mary|Michael|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Susan|Thomas|William"
)
_FAMILY_NAMES = (
    "Anderson|Bernard|Brown|Davis|Dubois|Fischer|Garcia|García|González|Johnson|Jones|López|Martin|"
    "Martínez|Miller|Moreau|Müller|Rodríguez|Schmidt|Schneider|Smith|Taylor|Weber|Williams|Wilson"
)
_TITLES = "mr|mrs|ms|miss|dr|prof|herr|frau|mme|monsieur|madame|señor|señora|sra?"
_STREET_WORDS = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)

# API key prefixes used by well-known services.
_KEY_PREFIXES = "AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xox[abp]-"

# Words indicating that the following number or code is not PII.
_NON_PII_CUES = (
    "build|checksum|commit|invoice|isbn|md5|model|order|page|serial|sha[0-9]*|version"
)

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)

    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0)
    checksum = aggregate(
        transform(reversed_digits, to_luhn_value), lit(0), lambda acc, x: acc + x
    )
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_national_id(value: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _looks_random(value: Column) -> Column:
    """Return true if lowercase, uppercase and digits alternate often, otherwise null (abstain)."""
    transitions = regexp_count(value, lit("[a-z][A-Z0-9]|[0-9][A-Z]"))
    return when(
        value.rlike("[a-z]") & value.rlike("[A-Z]") & (5 * transitions > length(value)),
        True,
    )


@dataclass(frozen=True)
class PiiKind:
    """Candidate pattern and labelling rules for one kind of PII.

    ``needs`` is a prefilter: ``pattern`` is only applied to texts that match it. ``form`` validates
    a candidate's format and returns null to abstain. ``listed`` is a gazetteer regex searched in
    the candidate. ``cues`` and ``doubts`` match positive and negative context words shortly before
    it. A ``certain`` kind is rule-based: the format check alone decides.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    form: Callable[[Column], Column] | None = None
    listed: str | None = None
    cues: str | None = None
    doubts: str | None = _NON_PII_CUES
    certain: bool = False


_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        form=isnotnull,
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        cues="contact|correo|courriel|e-?mail|mail|write",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        form=_is_ip,
        cues="address|client|host|ip|login|server",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        form=_is_card,
        listed=r"^(?:3[47]|4|5[1-5]|6011)[\x200-9-]{11}",
        cues="amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        form=lambda value: length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|33|34|44|49|52|61|81|86|91)",
        cues=_PHONE_CUES,
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        form=lambda value: when(value.rlike(r"^\([2-9]..\)|^[2-9]..([.-])...\1"), True),
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        form=_is_national_id,
        cues="social security|ssn|taxpayer",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![0-9])",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née?",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?:\x20{_CAPITALISED_WORD_PATTERN}){{2,4}}",
        listed=rf"\x20(?:{_STREET_WORDS})\b",
        cues="address|deliver to|lives at|ship to",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        form=_looks_random,
        listed=f"^(?:{_KEY_PREFIXES})",
        cues="bearer|key|passwd|password|secret|token",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?i:{_TITLES}|dear)\x20)"
        rf"(?:(?:{_GIVEN_NAMES})\x20|{_CAPITALISED_WORD_PATTERN}\x20(?!(?:{_GIVEN_NAMES})\x20\p{{Lu}}))"
        + _CAPITALISED_WORD_PATTERN,
        needs=r"\p{Ll}",
        listed=rf"^(?:{_GIVEN_NAMES})\x20|\x20(?:{_FAMILY_NAMES})$",
        cues=f"{_TITLES}|dear|name|patient|regards|signed|sincerely",
        doubts="city|company|hotel|lake|mount|river|saint|university",
    ),
)
