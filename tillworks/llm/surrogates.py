"""Pseudonymization of personal data with realistic surrogates, using only DataFrame operations.

A surrogate is derived from a keyed hash of the entity. It preserves the entity's type, length,
script, case, punctuation and check digit validity; a name also keeps its gender. All mentions of
an entity map to the same surrogate across the corpus, regardless of formatting. A candidate that
collides with a real entity or another surrogate is regenerated, so distinct entities stay distinct.
There are too few given names for that, so they are permuted within their gender and script, and
birth dates are likewise permuted within their year. Invalid dates get a generated surrogate.

Edge cases: null text stays null, and text without personal data is unchanged. Each row is handled
individually, even if ids are null or duplicated. Empty input produces an empty result.
"""

import hashlib
import hmac
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    create_map,
    date_add,
    date_diff,
    date_format,
    dayofyear,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trunc,
    try_to_date,
    unhex,
    upper,
    when,
    xxhash64,
    year,
    zip_with,
)

from tillworks.functions.columns import let
from tillworks.llm.entities import (
    DATE_FORMATS,
    GIVEN_NAMES,
    STREET_WORD,
    canonicalize_entity,
    parse_mention,
    build_mention_pattern,
    extract_name_parts,
)
from tillworks.llm.frames import row_key, scratch_steps, unique_column_name
from tillworks.sources.workspace import materialize, materialize_with_count

# Letters for even and odd positions, by script. Alternating them keeps names pronounceable.
_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιου"),
    "Arabic": ("بتجحدرزسعفقكلمن", "اوي"),
    "Hebrew": ("בגדזחטלסקרשת", "אהוי"),
    "Devanagari": ("कगचजतदनपबमरलवस", "कगतदनमयरलव"),
    "Han": ("王李张刘陈杨黄赵周吴", "明华文平安林海山云天"),
    "Hiragana": ("かさたなはまやらきしちに", "こそとのほもよろくすつぬ"),
    "Hangul": ("김이박최정강조윤장임", "민서준지현수영은우진"),
    "Alphabetic": ("bcdfghjklmnprstvwz", "aeiou"),
}

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# After this many collisions, assume the format has few unused values and lengthen each new candidate.
_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add or replace ``replacements``.

    That column lists each mention's ``kind`` and ``surrogate`` in order, without the original value.
    The result is deterministic for a given key and corpus. Values derived from the key appear in
    query plans, so the job's event logs are as sensitive as its input.
    """
    names_col, row_col, edits_col = (
        unique_column_name(docs, name) for name in ("names", "row", "made")
    )
    pattern = build_mention_pattern(col(names_col))
    with scratch_steps(docs.sparkSession) as materialize_step:
        # Materialize the expensive scan with the rows so that clean rows, the majority, skip the join.
        scanned = materialize_step(
            docs.withColumn(names_col, extract_name_parts(col("text")))
        )
        clean_docs = scanned.filter(isnull(names_col))
        pii_docs = scanned.filter(isnotnull(names_col))
        row_mentions = pii_docs.select(
            row_key(), regexp_extract_all("text", pattern, 0)
        )
        edits = materialize_step(
            _collect_replacements(row_mentions.toDF("row", "mentions").distinct(), key)
        )

    segments = split("text", pattern)
    parts = zip_with(
        segments,
        edits_col,
        lambda segment, edit: concat_ws("", segment, edit["surrogate"]),
    )
    rewritten = pii_docs.join(
        edits.toDF(row_col, edits_col), row_key() == col(row_col)
    ).withColumns({"text": array_join(parts, ""), "replacements": col(edits_col)})
    unchanged = clean_docs.withColumn("replacements", array())
    return rewritten.drop(row_col, edits_col).union(unchanged).drop(names_col)


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return a ``kind, surrogate, entity`` mapping for distinct canonical ``kind, entity`` rows.

    If several entities collide on an unused value, the smallest gets it and the others retry.
    """
    kind, entity = col("kind"), col("entity")
    permuted = when(
        kind == "given_name", element_at(_given_name_map(key), entity)
    ).when(kind == "birth_date", _shift_date(key, entity))
    mapping = materialize(
        entities.select("kind", permuted.alias("surrogate"), "entity").dropna()
    )
    pending, n_pending = materialize_with_count(entities.filter(isnull(permuted)))
    reserved = pending.select("kind", lower("entity").alias("surrogate")).union(
        mapping.select("kind", explode(array("surrogate", "entity")))
    )
    for attempt in itertools.count():
        if not n_pending:
            return mapping
        candidates = pending.select(
            "kind", _generate_surrogate(key, attempt).alias("surrogate"), "entity"
        )
        accepted, n_accepted = materialize_with_count(
            candidates.union(reserved.withColumn("entity", lit("")))
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
            .filter("entity != ''")
        )
        mapping = mapping.union(accepted)
        reserved = reserved.union(accepted.drop("entity"))
        n_pending -= n_accepted
        if n_pending:
            pending = materialize(pending.join(accepted, ["kind", "entity"], "anti"))


def _collect_replacements(row_mentions: DataFrame, key: bytes) -> DataFrame:
    """For each ``row``, collect the kinds and surrogates of its ``mentions`` in order."""
    mentions = materialize(
        row_mentions.select("row", posexplode("mentions").alias("number", "mention"))
        .select("row", "number", inline(array(parse_mention(col("mention")))))
        .withColumn("entity", canonicalize_entity(col("kind"), col("body")))
    )
    mapping = choose_surrogates(mentions.select("kind", "entity").distinct(), key)
    body = col("body")
    surrogate = col("surrogate")
    date = when(col("kind") == "birth_date", _format_date_like(body, surrogate))
    formatted = concat("lead", coalesce(date, _match_format(body, surrogate)), "tail")
    replacement = struct("kind", formatted.alias("surrogate")).alias("replacement")
    ordered = array_sort(collect_list(struct("number", replacement)))["replacement"]
    return (
        mentions.join(mapping, ["kind", "entity"])
        .groupBy("row")
        .agg(ordered.alias("made"))
    )


def _given_name_map(key: bytes) -> Column:
    """Map each given name to the next of the same script and gender, in a keyed cyclic order."""
    successors = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(), key=lambda x: hmac.digest(key, x.encode(), "sha256")
        )
        successors += zip(cycle, cycle[1:] + cycle[:1])
    return create_map(*[lit(name) for pair in successors for name in pair])


def _shift_date(key: bytes, date: Column) -> Column:
    """Shift a date by a keyed offset, wrapping within its year. Return null if it is invalid."""

    def shift_within_year(parsed_date: Column) -> Column:
        year_start = trunc(parsed_date, "year")
        days_in_year = date_diff(add_months(year_start, 12), year_start)
        offset = pmod(
            F.hash(_hmac(key, year(parsed_date).cast("string"))), days_in_year - 1
        )
        return date_add(
            year_start, (dayofyear(parsed_date) + offset) % days_in_year
        ).cast("string")

    return let(try_to_date(date, DATE_FORMATS[0]), shift_within_year)


def _format_date_like(mention: Column, date: Column) -> Column:
    """Format a date to match the mention. Return null if the mention is not a valid date."""
    parsed_date = date.try_cast("date")
    return coalesce(
        *[
            when(isnotnull(try_to_date(mention, fmt)), date_format(parsed_date, fmt))
            for fmt in DATE_FORMATS
        ]
    )


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, digest), 256)


def _generate_surrogate(key: bytes, attempt: int) -> Column:
    kind, entity = col("kind"), col("entity")
    padding = repeat(
        right(entity, lit(1)), max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    )

    def generate_from_seed(seed: Column) -> Column:
        def format_by_kind(scrambled: Column) -> Column:
            extra_chars = right(scrambled, length(padding))
            return (
                when(
                    kind == "email",
                    concat(extra_chars, _fake_email_address(entity, scrambled)),
                )
                .when(
                    kind == "ipv4", concat(_fake_ip_address(entity, seed), extra_chars)
                )
                .when(kind == "card", _fake_card_number(entity, scrambled))
                .when(kind == "iban", _fake_iban(entity, scrambled))
                .when(kind == "address", _fake_street_address(entity, scrambled))
                .otherwise(scrambled)
            )

        return let(
            _scramble(concat(entity, padding), kind.isin("hex_key", "ipv6"), seed),
            format_by_kind,
        )

    return let(
        _hmac(key, concat_ws(":", lit(str(attempt)), kind, entity)), generate_from_seed
    )


def _characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _scramble(text: Column, is_hexadecimal: Column, seed: Column) -> Column:
    """Replace each letter or digit with a pseudorandom one from the same character class."""

    def replace_character(character: Column, position: Column) -> Column:
        choices = when(character.rlike(r"\p{N}"), "0123456789")
        choices = choices.when(is_hexadecimal & character.rlike("[a-f]"), "abcdef")
        for script, letters in _LETTERS.items():
            is_in_script = character.rlike(rf"\p{{Is{script}}}")
            choices = choices.when(is_in_script, lit(list(letters))[position % 2])
        position_hash = F.hash(seed, position)
        return let(
            choices.otherwise(character),
            lambda alphabet: substring(
                alphabet, pmod(position_hash, length(alphabet)) + 1, 1
            ),
        )

    return array_join(transform(_characters(text), replace_character), "")


def _fake_email_address(original: Column, scrambled: Column) -> Column:
    """Build an email address that preserves the original top-level domain."""
    prefix = regexp_replace(scrambled, r"[^.]*\z", "")
    return concat(prefix, substring_index(original, ".", -1))


def _fake_street_address(original: Column, scrambled: Column) -> Column:
    """Build an address with the original street type and no leading zero in the house number."""
    position = regexp_instr(original, lit(STREET_WORD))
    address = overlay(scrambled, regexp_extract(original, STREET_WORD, 0), position)
    return regexp_replace(address, r"(?<!\d)0", "1")


def _fake_ip_address(original: Column, seed: Column) -> Column:
    """Build a valid IPv4 address that preserves the number of digits in each octet."""

    def generate_octet(octet: Column, position: Column) -> Column:
        min_value = element_at(lit([0, 10, 100]), length(octet))
        range_size = element_at(lit([10, 90, 156]), length(octet))
        return (min_value + pmod(xxhash64(seed, position), range_size)).cast("string")

    return array_join(transform(split(original, r"\."), generate_octet), ".")


def _fake_card_number(original: Column, scrambled: Column) -> Column:
    """Build a card number that preserves the leading network digit and the Luhn sum modulo 10."""

    def luhn_sum(number: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        digits = reverse(_characters(number)).cast("array<int>")
        terms = transform(
            digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
        )
        return aggregate(terms, lit(0), lambda total, term: total + term)

    payload = concat(left(original, lit(1)), substring(scrambled, 3, length(scrambled)))
    check_digit = pmod(
        luhn_sum(original) - luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _fake_iban(original: Column, scrambled: Column) -> Column:
    """Build an IBAN with the original country code and valid check digits."""
    country = left(original, lit(2))
    account = substr(scrambled, lit(5))
    values = transform(
        _characters(concat(account, country, lit("00"))),
        lambda character: conv(character, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_format(mention: Column, surrogate: Column) -> Column:
    """Apply the mention's case and punctuation to the surrogate's letters and digits."""

    def append_character(state: Column, character: Column) -> Column:
        is_alnum = character.rlike(_LETTER_OR_DIGIT)
        next_char = left(state["rest"], lit(1))
        cased = when(character.rlike(r"\p{Lu}"), upper(next_char)).otherwise(next_char)
        return struct(
            concat(state["done"], when(is_alnum, cased).otherwise(character)).alias(
                "done"
            ),
            substr(state["rest"], is_alnum.cast("int") + 1).alias("rest"),
        )

    surrogate_chars = regexp_replace(surrogate, r"[^\p{L}\p{N}]", "")
    return aggregate(
        _characters(mention),
        struct(lit("").alias("done"), surrogate_chars.alias("rest")),
        append_character,
        lambda state: concat(state["done"], state["rest"]),
    )
