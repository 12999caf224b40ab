"""All names, addresses, numbers and keys in this file are synthetic test data."""

import ipaddress
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import concat, lit

from tests.llm.corpus import (
    collect_by_id,
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    table,
)
from tillworks.llm.entities import GIVEN_NAMES
from tillworks.llm.surrogates import choose_surrogates, replace_personal_data

ADDRESSES = {
    "221 Old Miller Street": r"[1-9]\d\d \w+ \w+ Street",
    "12, rue de la Fontaine": r"[1-9]\d, rue de la \w+",
    "Calle Mayor, 10": r"Calle \w+, [1-9]\d",
    "Lindenstraße 5": r"\w+straße [1-9]",
}

ENTITIES = {
    **dict.fromkeys(ADDRESSES, "address"),
    "1 Elm St": "address",
    "Jo.Doe-42@mail.example.org": "email",
    "иван@почта.example": "email",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "078-05-1120": "national_id",
    "203.0.113.77": "ipv4",
    "2001:db8::ff00:42": "ipv6",
    "DE89 3704 0044 0532 0130 00": "iban",
    "0123456789abcdef" * 2: "hex_key",
    "ghp_" + "aB3" * 12: "secret",
}

OTHER_TEXTS = [
    "JO.DOE-42@MAIL.EXAMPLE.ORG, 202.555.0143, 4111111111111111",
    "Maria Lindqvist met Mr. John Lindqvist. Later Maria left, and Dr. Okafor-Reyes rang.",
    "Анна Петрова, Иван Петров, Νίκος Παπαδόπουλος",
    "Version 1.2.3.4.5 of 2024-01-31 costs 1,299.00 at 999.1.1.1. The secret: patience, says GNU.",
    f'DB_PASSWORD=Xy7!oops "pwd": "letmein" token = "{"0123456789abcdef" * 2}"',
]


def shape(text):
    char_classes = {
        "[0-9]": "9",
        "[a-z]": "a",
        "[A-Z]": "A",
        "[а-я]": "я",
        "[А-Я]": "Я",
    }
    for pattern, placeholder in (char_classes | {"[ά-ώ]": "ω", "[Ά-Ω]": "Ω"}).items():
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [f'see "{entity}".' for entity in ENTITIES] + OTHER_TEXTS
    rows_by_id = collect_by_id(
        replace_personal_data(create_docs_df(spark, texts), b"first key")
    )
    return dict(
        zip([*ENTITIES, *OTHER_TEXTS], (rows_by_id[i] for i in range(len(texts))))
    )


def get_surrogate(replaced, entity):
    return replaced[entity].replacements[0].surrogate


@pytest.mark.parametrize("entity, kind", ENTITIES.items())
def test_surrogate_preserves_entity_type_script_and_format(replaced, entity, kind):
    [(actual_kind, surrogate)] = replaced[entity].replacements
    assert (actual_kind, shape(surrogate)) == (
        kind,
        shape(entity),
    ) and surrogate != entity
    assert replaced[entity].text == f'see "{surrogate}".'


def test_surrogates_are_valid_values(replaced):
    ipaddress.ip_address(get_surrogate(replaced, "203.0.113.77"))
    ipaddress.ip_address(get_surrogate(replaced, "2001:db8::ff00:42"))
    card = get_surrogate(replaced, "4111 1111 1111 1111").replace(" ", "")
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(card[::-1])
    )
    assert card[0] == "4" and luhn_sum % 10 == 0
    iban = get_surrogate(replaced, "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert get_surrogate(replaced, "+44 20 7946 0958").startswith("+44 ")


def test_surrogate_is_consistent_across_entity_formats(replaced):
    email, phone, card = replaced[OTHER_TEXTS[0]].text.split(", ")
    assert email == get_surrogate(replaced, "Jo.Doe-42@mail.example.org").upper()
    assert get_surrogate(replaced, "+1 (202) 555-0143") == "+1 ({}) {}-{}".format(
        *phone.split(".")
    )
    assert card == get_surrogate(replaced, "4111 1111 1111 1111").replace(" ", "")


def test_names_preserve_gender_script_and_coreference(replaced):
    latin_pattern = (
        r"(\w+) (\w+) met Mr\. (\w+) \2\. Later \1 left, and Dr\. (\w+)-(\w+) rang\."
    )
    female_name, surname, male_name, *doctor_names = re.fullmatch(
        latin_pattern, replaced[OTHER_TEXTS[1]].text
    ).groups()
    assert not {female_name, surname, male_name, *doctor_names} & set(
        re.findall(r"\w+", OTHER_TEXTS[1])
    )
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )

    non_latin_pattern = r"(\w+) (\w+)ова, (\w+) \2ов, (\w+) (\w+)ος"
    female_name, surname, male_name, greek_name, greek_surname = re.fullmatch(
        non_latin_pattern, replaced[OTHER_TEXTS[2]].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert greek_name in GIVEN_NAMES["Greek", "male"] and surname != "Петр"
    assert (shape(surname), shape(greek_surname)) == (
        shape("Петр"),
        shape("Παπαδόπουλ"),
    )


def test_replaces_credential_values_and_preserves_key_names(replaced):
    row = replaced[OTHER_TEXTS[4]]
    assert [replacement.kind for replacement in row.replacements] == [
        "password",
        "password",
        "hex_key",
    ]
    key = get_surrogate(replaced, "0123456789abcdef" * 2)
    pattern = (
        rf'DB_PASSWORD=[A-Z][a-z]\d![a-z]{{4}} "pwd": "[a-z]{{7}}" token = "{key}"'
    )
    assert re.fullmatch(pattern, row.text) and not re.search("oops|letmein", row.text)


@pytest.mark.parametrize("address, form", ADDRESSES.items())
def test_address_surrogate_preserves_only_street_type(replaced, address, form):
    surrogate = get_surrogate(replaced, address)
    assert re.fullmatch(form, surrogate)
    assert not re.search("Miller|Fontaine|Mayor|Linden", surrogate)


def test_dates_of_birth_are_permuted_within_their_year(spark, jvm_only):
    dates = [str(date(1984, 1, 1) + timedelta(offset)) for offset in range(366)]
    texts = [
        " ".join(f"born on {day}" for day in dates),
        "DOB: 01/13/1984, geboren am 13.01.1984, née le 13/01/1984",
        "Born 30.02.1984",
        "Released on 1984-01-13, after 3 Long Days on Main Street.",
    ]
    rows_by_id = collect_by_id(
        replace_personal_data(create_docs_df(spark, texts), b"key")
    )
    permuted_dates = re.findall(r"born on (\S+)", rows_by_id[0].text)
    assert sorted(permuted_dates) == dates and all(
        old != new for old, new in zip(dates, permuted_dates)
    )
    day = date.fromisoformat(permuted_dates[12])
    assert (
        rows_by_id[1].text
        == f"DOB: {day:%m/%d/%Y}, geboren am {day:%d.%m.%Y}, née le {day:%d/%m/%Y}"
    )
    assert (
        shape(rows_by_id[2].text) == shape(texts[2]) and rows_by_id[2].text != texts[2]
    )
    assert rows_by_id[3].text == texts[3]


def test_text_without_pii_is_unchanged(replaced):
    assert replaced[OTHER_TEXTS[3]][1::2] == (OTHER_TEXTS[3], [])


def test_surrogates_avoid_collisions_and_depend_on_key(spark, jvm_only, no_broadcasts):
    addresses = [".".join(f"{number:04d}") for number in range(600)]
    entities_df = table(
        spark, [("ipv4", a) for a in addresses], "kind string, entity string"
    )
    surrogates = {
        row.entity: row.surrogate
        for row in choose_surrogates(entities_df, b"one").collect()
    }
    assert sorted(surrogates) == addresses
    assert len(set(surrogates.values()) - set(addresses)) == len(addresses)

    phone_df = table(spark, [("phone", "2025550143")], "kind string, entity string")
    phone_surrogates = [
        choose_surrogates(phone_df, key).first().surrogate
        for key in (b"one", b"one", b"two")
    ]
    assert phone_surrogates[0] == phone_surrogates[1] != phone_surrogates[2]


def test_edge_case_rows(spark, jvm_only):
    docs_df = create_edge_case_df(spark).withColumn(
        "text", concat("text", lit(" 10.20.30.40"))
    )
    rows = replace_personal_data(docs_df, b"").collect()
    [surrogate_ip] = {
        replacement.surrogate for row in rows for replacement in row.replacements
    }
    restored = [
        (r.doc_id, r.text and r.text.replace(surrogate_ip, "10.20.30.40")) for r in rows
    ]
    assert Counter(restored) == Counter(row[:2] for row in docs_df.collect())
    assert all(row.text is None or row.text.endswith(surrogate_ip) for row in rows)
    assert surrogate_ip != "10.20.30.40" and extra_columns_unchanged(rows)


def test_empty_table(spark):
    assert replace_personal_data(table(spark, []), b"key").isEmpty()
