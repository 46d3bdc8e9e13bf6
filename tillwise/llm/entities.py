"""Detect PII with regular expressions and name lists, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, and the titles and particles that precede a surname.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Jane Jennifer
        Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Sabine
        Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Andrew Carlos Daniel David François Jacques James Javier John José Joseph
        Juan Jürgen Klaus Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
SURNAME_PARTICLES = "da de del della den der di du la le van von".split()
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Self-introduction phrases that precede a name.
INTRODUCTIONS = "my name is|mein name ist|ich heiße|je m['’]appelle|me llamo|меня зовут"
# Street types by position (after the name, as a suffix, or before it), and street name particles.
TRAILING_STREET_TYPES = "Street|Avenue|Road|Lane|Boulevard"
STREET_SUFFIXES = "straße|strasse|gasse|allee|platz|weg"
LEADING_STREET_TYPES = "rue|avenue|boulevard|Calle|Avenida|Paseo"
STREET_PARTICLE = "de|del|des|du|la|las|los"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_HOUSE_NUMBER = r"[1-9]\d{0,4}+[a-zA-Z]?+"
_PLACE_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_PLACE = rf"{_PLACE_WORD}(?:[ -]{_PLACE_WORD}){{0,2}}"
_NAMED_STREET = rf"(?:{LEADING_STREET_TYPES}) (?:(?:{STREET_PARTICLE}) ){{0,2}}{_PLACE}"
# Regex for each PII type. Order matters: a mention is classified by the first matching pattern.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"\p{{XDigit}}{{4}}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}})"
    + _HEXTET,
    # ISBNs and epoch-millisecond timestamps start with digits that no card network uses.
    "card": r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}",
    "secret": r"AKIA[A-Z\d]{16}|(?:gh[opsu]_|sk[-_]|xox[abp]-)[\w-]{20,}+",
    "street": rf"{_HOUSE_NUMBER}(?: {_PLACE} (?:{TRAILING_STREET_TYPES})|,? {_NAMED_STREET})"
    rf"|(?=\p{{Lu}})(?:{_PLACE_WORD}(?<={STREET_SUFFIXES})|{_NAMED_STREET},?) (?!\d{{4}}){_HOUSE_NUMBER}",
}
# A long value containing a digit also counts as a secret when assigned to a credential-like name.
_ASSIGNED_SECRET = (
    r"""(?<=["'=:]|[=:] )(?=[\w+/-]{12})(?=[\w+/-]{0,200}\d)"""
    r"""(?<=(?i:token|secret|password|passwd|key)["']? ?[=:] ?["']?)[\w+/-]++"""
)
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_WORD = r"(?:\p{Lu}['’]|Mac|Mc)?\p{Lu}\p{Ll}{1,30}+"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = f"(?:{'|'.join(ALL_GIVEN_NAMES)}) "
_INITIALS_OR_PARTICLES = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(SURNAME_PARTICLES)}) ){{0,3}}"
_NAME = rf"{_INITIALS_OR_PARTICLES}(?!{_TITLE}){_NAME_WORD}(?:-{_NAME_WORD})?"
_NAME_CONTEXT = rf"(?:(?:{_TITLE}){{1,3}}+|(?<=(?iu:{INTRODUCTIONS}) ))"
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?:{_NAME_CONTEXT}(?:{_NAME} )?|{_GIVEN_NAME})"
    rf"(?:{_GIVEN_NAME}){{0,2}}{_NAME}{_END}"
)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of the person names in a text.

    A name must start with a known given name, or follow a title or a phrase like "my name is".
    Initials and particles such as "van" may occur within a name but are not returned.
    """
    person_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 0), " ")
    return F.array_except(
        F.regexp_extract_all(person_names, F.lit(_NAME_WORD), 0), F.lit(TITLES)
    )


def build_mention_pattern(name_words: Column) -> Column:
    """Build a regex matching all PII patterns and ``name_words``, even standalone or uppercase."""
    name_variants = F.concat(
        name_words, F.transform(name_words, lambda word: F.upper(word))
    )
    alternatives = F.concat_ws(
        "|", F.lit(_ASSIGNED_SECRET), *map(F.lit, PII_PATTERNS.values()), name_variants
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    """Classify a mention as 'given_name', 'surname' or one of the types in ``PII_PATTERNS``."""
    pii_type = F.when(F.initcap(mention).isin(ALL_GIVEN_NAMES), "given_name")
    for type_name, pattern in PII_PATTERNS.items():
        pii_type = pii_type.when(mention.rlike(f"^(?:{pattern})$"), type_name)
    return pii_type.when(mention.rlike(r"\d"), "secret").otherwise("surname")
