"""Regex-based PII detection, implemented as column expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    try_to_date,
    when,
)

from tillworks.functions.columns import let

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Camille Carmen Claire Elizabeth Emily Emma Isabel Jane "
    "Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Sarah Sofia Susan Ursula",
    (
        "Latin",
        "male",
    ): "Carlos Daniel David George Hans Jacques James Javier John Jose Juan Klaus "
    "Michael Miguel Paul Peter Pierre Richard Robert Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Άννα Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics that precede a surname.
_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?)\.?|Miss|Herr|Frau"

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_SURNAME = r"\p{Lu}\p{Ll}{1,30}+"
_PERSON = rf"(?=\p{{Lu}})(?:(?:{_TITLE}|{_GIVEN}) ){{1,4}}{_SURNAME}(?:-{_SURNAME})?"
_HEXTET = r"[\da-fA-F]{1,4}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Access key prefixes used by common services.
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|sk-|sk_live_|xox[abp]-"
_SECRET = rf"(?:{_KEY_PREFIX})[\w-]{{15,200}}[^\W_]"
_HEX_KEY = r"(?=[a-f]{0,31}\d)[\da-f]{32,128}|(?=[A-F]{0,31}\d)[\dA-F]{32,128}"

# Colons also occur in prose, so a value after a colon must be quoted or contain a digit.
_ASSIGNMENT = (
    r"(?=[psatPSAT])(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?"
    r"(?:= ?[\"']?|: ?(?:[\"']|(?=\S{0,200}\d)))"
)

# Street types follow the name in English, precede it in French and Spanish, and form a compound
# suffix in German. A street only matches as an address if it has a house number.
_STREET_SUFFIX = "Street|Avenue|Boulevard|Road|Lane|Drive|Blvd|Ave|Rd|St"
_STREET_PREFIX = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Cc]alle|[Aa]venida|[Pp]aseo"
_STREET_COMPOUND_SUFFIX = "straße|strasse|gasse|allee|platz"
_ARTICLE = "(?: de la| del| des| de| du)?"
_NAMED_STREET = rf"(?:{_STREET_PREFIX}){_ARTICLE}(?: {_SURNAME}){{1,3}}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+"
_ADDRESS = (
    rf"{_HOUSE_NUMBER}(?:(?: {_SURNAME}){{1,3}} (?:{_STREET_SUFFIX})|,? {_NAMED_STREET})"
    rf"|(?=[RABCPrabcp]){_NAMED_STREET},? {_HOUSE_NUMBER}"
    rf"|{_SURNAME}(?= \d)(?<={_STREET_COMPOUND_SUFFIX}) {_HOUSE_NUMBER}"
)

# Matches the street type in a lowercase address.
STREET_WORD = (
    rf"(?<= )(?:{_STREET_SUFFIX.lower()})\z|(?:{_STREET_COMPOUND_SUFFIX})(?= \d)"
    rf"|(?<!\p{{L}})(?:{_STREET_PREFIX}){_ARTICLE}(?= )"
)

# Supported date formats as Spark datetime patterns, in order of precedence.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")

_BIRTH_DATE_PREFIX = (
    r"(?=[bdgnBDGN])"
    r"(?i:born(?: on)?|birthday|date of birth|dob|geboren am|née? le|nacid[oa] el):? "
)
_DATE = r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d"


class EntityType(NamedTuple):
    """An entity regex and the non-PII prefix (``lead``) and suffix (``tail``) to preserve."""

    pattern: str
    lead: str = ""
    tail: str = ""


# Listed in order of match precedence.
ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "secret": EntityType(_SECRET, lead=_KEY_PREFIX),
    "hex_key": EntityType(_HEX_KEY),
    "password": EntityType(
        rf"{_ASSIGNMENT}(?!{_SECRET}|{_HEX_KEY})[^\s\"']{{5,200}}[\p{{L}}\p{{N}}]",
        lead=_ASSIGNMENT,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: \d{4}){1,6}(?: \d{1,3})?)"
    ),
    "card": EntityType(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    "national_id": EntityType(r"\d{3}-\d{2}-\d{4}"),
    "ipv4": EntityType(rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": EntityType(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}"
    ),
    "phone": EntityType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        lead=r"\+\d{1,3}(?=[ .(-])|\+\d",
    ),
    "address": EntityType(_ADDRESS),
    "birth_date": EntityType(
        rf"{_BIRTH_DATE_PREFIX}(?:{_DATE})", lead=_BIRTH_DATE_PREFIX
    ),
}

# Surname suffixes that indicate gender or origin.
_SURNAME_ENDING = r"(?<=..)(?:ова|ева|ина|ов|ев|ин|ая|ий|ος|ου|ης|ας|η|ová|ski|ska)"

_NAME_ENTITY_TYPES = {
    "given_name": EntityType(_GIVEN),
    "surname": EntityType(_SURNAME, tail=_SURNAME_ENDING),
}
_STRUCTURED_PII = "|".join(entity_type.pattern for entity_type in ENTITY_TYPES.values())
_OPEN = r"(?<![\p{L}\p{N}])(?:"
_CLOSE = r")(?![\p{L}\p{N}])"


def extract_name_parts(text: Column) -> Column:
    """Extract the given names and surnames from a text, or null if it contains no PII at all.

    A person is detected by a title or a known given name. Each part of that name then counts
    as a mention wherever else it appears in the text.
    """

    def extract_from_matches(matches: Column) -> Column:
        full_names = array_join(
            F.filter(matches, lambda x: x.rlike(rf"\A(?:{_PERSON})\z")), " "
        )
        parts = regexp_extract_all(full_names, lit(rf"(?!(?:{_TITLE}) ){_SURNAME}"), 0)
        return when(size(matches) > 0, array_distinct(parts))

    pii_pattern = lit(f"{_OPEN}{_STRUCTURED_PII}|{_PERSON}{_CLOSE}")
    return let(regexp_extract_all(text, pii_pattern, 0), extract_from_matches)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for all PII mentions in a text, given its :func:`extract_name_parts` result."""
    return concat(lit(_OPEN), concat_ws("|", lit(_STRUCTURED_PII), names), lit(_CLOSE))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``body`` and ``tail``."""
    cases = []
    for name, entity_type in {**ENTITY_TYPES, **_NAME_ENTITY_TYPES}.items():
        parts_pattern = rf"\A({entity_type.lead}|)(.*?)({entity_type.tail}|)\z"
        fields = [
            regexp_extract(mention, parts_pattern, group).alias(part)
            for group, part in enumerate(("lead", "body", "tail"), start=1)
        ]
        is_match = mention.rlike(rf"\A(?:{entity_type.pattern})\z")
        cases.append(when(is_match, struct(lit(name).alias("kind"), *fields)))
    return coalesce(*cases)


def canonicalize_entity(kind: Column, body: Column) -> Column:
    """Normalize an entity so that differently formatted mentions of it compare equal."""
    is_number = kind.isin("iban", "card", "national_id", "phone")
    parsed_date = coalesce(
        *[try_to_date(body, date_format) for date_format in DATE_FORMATS]
    )
    return (
        when(is_number, lower(regexp_replace(body, r"[^A-Z\d]", "")))
        .when(kind.isin("secret", "password"), body)
        .when(kind == "birth_date", coalesce(parsed_date.cast("string"), body))
        .otherwise(lower(translate(body, "İ", "I")))
    )
