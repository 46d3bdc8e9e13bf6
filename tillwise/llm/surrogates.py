"""Keyed, format-preserving surrogates for pseudonymising personal data.

An entity is identified by its ``kind`` and a normalised ``value`` shared by all its mentions.
Its surrogate is derived from a secret key, then formatted to match each mention.
"""

from __future__ import annotations

import hmac
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.entities import (
    GIVEN_NAMES,
    TRAILING_STREET_TYPES,
    LEADING_STREET_TYPES,
    STREET_SUFFIXES,
    STREET_PARTICLE,
)
from tillwise.llm.expressions import let
from tillwise.sources.scratch import materialize

# Replacement alphabet per character class; the first matching class applies. Vowels map to
# vowels, so names stay pronounceable and keep their script.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    r"\p{IsGreek}": "βγδθκλμνπρτ",
    r"\p{IsArabic}": "بتجدرسفكلمن",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周",
    r"\p{L}": "bcdfghklmnprstvz",
}
HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}
# Parts preserved in a surrogate: secret prefixes that identify the issuer, an email's top-level
# domain, gendered surname suffixes, and the street types, particles and suffixes that mark a
# street name.
SECRET_PREFIX_PATTERN = "^(AKIA|gh[opsu]_|sk[-_]|xox[abp]-)"
TOP_LEVEL_DOMAIN_PATTERN = r"(\.[^.]+)$"
GENDERED_SUFFIX_PATTERN = "(?<=..)([оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η)$"
STREET_WORDS_PATTERN = (
    rf"(?i)(?<!\S)(?:{TRAILING_STREET_TYPES}|{LEADING_STREET_TYPES}|{STREET_PARTICLE})(?= \p{{L}}|$)"
    rf"|(?:{STREET_SUFFIXES})(?= \d)"
)

NUMBER_KINDS = ("phone", "card", "national_id")
# Matches the digits of a number's normalised value, which excludes a phone's country code.
DIGIT_PATTERN = r"(?<!\+|\+[2-689])\d"
# After this many collisions the format is considered exhausted, and each retry adds a digit.
FORMAT_PRESERVING_ATTEMPTS = 8


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical value, such as a number's digits or the lower-cased text."""
    digits = F.array_join(F.regexp_extract_all(mention, F.lit(DIGIT_PATTERN), 0), "")
    return (
        F.when(kind.isin(*NUMBER_KINDS), digits)
        .when(kind == "iban", F.translate(mention, " ", ""))
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``left``."""
    return F.array_join(F.zip_with(left, right, lambda a, b: F.concat_ws("", a, b)), "")


def _match_case(template: Column, text: Column) -> Column:
    def copy_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return F.array_join(
        F.zip_with(F.split(template, ""), F.split(text, ""), copy_case), ""
    )


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's separators or capitalisation to the surrogate."""
    characters = F.split(surrogate, "")
    return (
        F.when(
            kind.isin(*NUMBER_KINDS),
            interleave(F.split(mention, DIGIT_PATTERN), characters),
        )
        .when(kind == "iban", interleave(F.split(mention, "[^ ]"), characters))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(_match_case(mention, surrogate))
    )


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _scramble(
    text: Column, seed: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    def replace(character: Column, position: Column) -> Column:
        matches = (
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        )
        return let(
            F.coalesce(*matches, character),
            lambda alphabet: F.substring(
                alphabet, _seeded_index(seed, position, F.length(alphabet)) + 1, 1
            ),
        )

    characters = F.regexp_extract_all(F.lower(text), F.lit("."), 0)
    return F.array_join(F.transform(characters, replace), "")


def _scramble_except(pattern: str, text: Column, seed: Column) -> Column:
    """Scramble the text, preserving the prefix or suffix matched by ``pattern``."""
    affix = F.regexp_extract(text, pattern, 1)
    scrambled = _scramble(F.regexp_replace(text, pattern, ""), seed)
    return (
        F.concat(affix, scrambled)
        if pattern.startswith("^")
        else F.concat(scrambled, affix)
    )


def _fake_card_number(digits: Column, seed: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, position: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
        return F.concat(
            payload,
            F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)),
        )

    middle = F.substring(digits, 2, F.length(digits) - 2)
    return let(
        F.concat(F.left(digits, F.lit(1)), _scramble(middle, seed)), append_check_digit
    )


def _fake_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and valid mod-97 check digits (A-Z as 10-35)."""
    country = F.left(iban, F.lit(2))

    def update_remainder(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""),
            F.lit(0),
            update_remainder,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(F.upper(_scramble(F.substr(iban, F.lit(5)), seed)), build_iban)


def _fake_ip_address(address: Column, seed: Column, preserve_widths: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        width = F.length(octet) if preserve_widths else F.lit(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        num_choices = F.lit([254, 9, 90, 155])[width]
        return (min_value + _seeded_index(seed, position, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _fake_street_address(address: Column, seed: Column) -> Column:
    """Scramble the street name and house number, preserving the street type."""
    parts = F.split(address, STREET_WORDS_PATTERN)
    scrambled = F.transform(
        parts, lambda part, position: _scramble(part, F.xxhash64(seed, position))
    )
    street_words = F.regexp_extract_all(address, F.lit(STREET_WORDS_PATTERN), 0)
    return F.regexp_replace(interleave(scrambled, street_words), r"(?<!\d)0", "1")


def _with_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Add each entity's candidate ``surrogate`` for this attempt."""
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    inner_hash = F.sha2(
        F.concat_ws("\0", F.lit(key), F.lit(str(attempt)), kind, value), 256
    )
    is_hex = (kind == "ipv6") | (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    surrogate = (
        F.when(kind == "card", _fake_card_number(value, seed))
        .when(kind == "iban", _fake_iban(value, seed))
        .when(
            kind == "ip",
            _fake_ip_address(value, seed, attempt < FORMAT_PRESERVING_ATTEMPTS // 2),
        )
        .when(kind == "street", _fake_street_address(value, seed))
        .when(kind == "email", _scramble_except(TOP_LEVEL_DOMAIN_PATTERN, value, seed))
        .when(kind == "surname", _scramble_except(GENDERED_SUFFIX_PATTERN, value, seed))
        .when(is_hex, _match_case(value, _scramble(value, seed, HEX_ALPHABETS)))
        .when(
            kind == "secret",
            _match_case(value, _scramble_except(SECRET_PREFIX_PATTERN, value, seed)),
        )
        .otherwise(_scramble(value, seed))
    )
    if attempt >= FORMAT_PRESERVING_ATTEMPTS:
        extra_digits = F.lit("0" * (attempt - FORMAT_PRESERVING_ATTEMPTS + 1))
        surrogate = F.concat(surrogate, _scramble(extra_digits, F.reverse(seed)))
    seeded = entities.withColumn("seed", F.sha2(F.concat(F.lit(key), inner_hash), 256))
    return seeded.select("kind", "value", surrogate.alias("surrogate"))


def _build_given_name_map(key: str) -> Column:
    """Map given names by a keyed cyclic permutation within each script and gender group."""
    names, successors = [], []
    for group in GIVEN_NAMES.values():
        cycle = sorted(
            group, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    pairs = ",".join(
        f"{name}:{successor}" for name, successor in zip(names, successors)
    )
    return F.str_to_map(F.lit(pairs.lower()))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    A candidate is rejected if it is a real value in the corpus or is already assigned. When
    entities collide on a candidate, the lowest value gets it and the others retry. Given names
    are permuted within a list, so they can't collide but may match another person's real name.
    """
    entities = materialize(entities.select("kind", "value").distinct(), "entities")
    is_given_name = F.col("kind") == "given_name"
    surrogate_name = _build_given_name_map(key)[F.col("value")]
    assigned = entities.where(is_given_name).withColumn("surrogate", surrogate_name)
    pending = entities.where(~is_given_name)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    for attempt in itertools.count():
        if pending.isEmpty():
            return assigned
        candidates = _with_candidate_surrogates(pending, key, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        # Reserved surrogates have a null value, which sorts first and so blocks every candidate.
        colliding_values = F.sort_array(F.collect_list(F.struct("value")))["value"]
        ranked = materialize(
            candidates.groupBy("kind", "surrogate")
            .agg(colliding_values.alias("rivals"))
            .select("kind", F.posexplode("rivals").alias("place", "value"), "surrogate")
            .where(F.isnotnull("value")),
            "surrogates",
        )
        accepted = ranked.where("place = 0").drop("place")
        assigned = assigned.unionByName(accepted)
        reserved = reserved.unionByName(accepted.drop("value"))
        pending = ranked.where("place > 0").select("kind", "value")
