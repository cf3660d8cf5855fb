"""PII entity types, with their detection patterns and format-preserving surrogate generators."""

import dataclasses
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from kinfold.llm.columns import evaluate_once

# Common given names, by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah "
        "Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria María Marie Mary Olivia "
        "Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David Diego François Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Luis Lukas Matthew Michael Miguel Mohammed "
        "Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ),
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics that precede a name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Srta Señor Señora"
)
# Suffixes that indicate gender in Slavic, Greek, Icelandic and Romance names.
GENDERED_SUFFIXES = {
    "female": "овна евна ова ева ина ская а я οπούλου ίδου ου α η ová ova eva ska dóttir a",
    "male": "ович евич ов ев ин ский όπουλος ίδης ος ης ας ov ev ski sson o",
}
# Characters are replaced within their own class to preserve script and pronounceability.
CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Fallback for other letters: the first and last of a range of common letters per Unicode script.
SCRIPT_LETTERS = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Arabic": "تغ",
    "Hebrew": "את",
    "Devanagari": "कन",
    "Han": "一侭",
    "Hiragana": "あん",
    "Katakana": "アン",
}

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = r"(?:O['’]|Mc|Mac)?\p{Lu}\p{Ll}{1,30}+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"
_KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|[sr]k_(?:live|test)_|sk-)"
_SECRET_LABEL_PATTERN = (
    r"""(?i:token|secret|password|passwd|api[_-]?key)["']? ?[:=] ?["']?"""
)
_SECRET_PATTERN = r"(?=[\w+/-]{0,64}\d)[\w+/-]{12,}+"
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


@dataclasses.dataclass(frozen=True)
class EntityType:
    """Detection and surrogate generation rules for one type of PII.

    `pattern` finds mentions in a text, and `shape` distinguishes them from mentions of later types.
    A prefix matching `kept` is preserved. The remaining characters that match `slot` are lowercased
    to form the normalized entity; all others are treated as formatting. `invent` generates a
    surrogate from an entity and a random seed.
    """

    name: str
    pattern: str | None
    shape: str
    slot: str
    invent: Callable[[Column, Column], Column]
    kept: str = "^"


def _randomize_chars(
    entity: Column, seed: Column, classes: tuple[str, ...] = CHARACTER_CLASSES
) -> Column:
    """Replace each letter and digit with a random character from the same class."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabets = [
            when(lit(char_class).contains(char), char_class) for char_class in classes
        ]
        for script, (first, last) in SCRIPT_LETTERS.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            alphabets.append(when(char.rlike(rf"[\p{{L}}&&\p{{Is{script}}}]"), letters))
        alphabets.append(
            when(char.rlike(_ALPHANUMERIC_PATTERN), string.ascii_lowercase)
        )
        return evaluate_once(
            coalesce(*alphabets, char),
            lambda alphabet: _sample_char(alphabet, seed, index),
        )

    return array_join(
        transform(regexp_extract_all(entity, lit("(?s)."), 0), replace_char), ""
    )


def _sample_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return substring(
        alphabet, (pmod(xxhash64(seed, index), length(alphabet)) + 1).cast("int"), 1
    )


def _randomize_before_suffix(
    suffix_pattern: str, entity: Column, seed: Column
) -> Column:
    stem = _randomize_chars(regexp_replace(entity, suffix_pattern, ""), seed)
    return concat(stem, regexp_extract(entity, suffix_pattern, 0))


def _generate_email(address: Column, seed: Column) -> Column:
    return _randomize_before_suffix(r"\.[^.]*$", address, seed)


def _generate_name(name: Column, seed: Column) -> Column:
    """Randomize a name, preserving a gendered suffix if at least three letters precede it."""
    suffixes = "|".join(" ".join(GENDERED_SUFFIXES.values()).split())
    return _randomize_before_suffix(f"(?<=...)(?:{suffixes})$", name, seed)


def _generate_ipv4(address: Column, seed: Column) -> Column:
    def generate_octet(digits: Column, index: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), length(digits))
        n_values = element_at(lit([9, 90, 155]), length(digits))
        return (min_value + pmod(xxhash64(seed, index), n_values)).cast("string")

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_code(code: Column, seed: Column) -> Column:
    hexadecimal = _randomize_chars(code, seed, (string.digits, "abcdef"))
    alphanumeric = _randomize_chars(code, seed, (string.digits, string.ascii_lowercase))
    return when(code.rlike("^[0-9a-f]+$"), hexadecimal).otherwise(alphanumeric)


def _generate_number(number: Column, seed: Column) -> Column:
    """Randomize all digits but the first, which identifies a card network or is a trunk prefix."""
    digits = transform(
        sequence(lit(2), length(number)),
        lambda index: _sample_char(lit(string.digits), seed, index),
    )
    return concat(left(number, lit(1)), array_join(digits, ""))


def _generate_card(number: Column, seed: Column) -> Column:
    body = left(_generate_number(number, seed), length(number) - 1)
    return evaluate_once(
        body, lambda b: concat_ws("", b, pmod(-_luhn_sum(concat(b, lit("0"))), 10))
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    country_code = left(iban, lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country_code, lit("00"), account))
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), account)

    return evaluate_once(_generate_code(substr(iban, lit(5)), seed), build_iban)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), apply_weight)
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat_ws("", remainder, conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder)


_EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
)
_IPV4_PATTERN = rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)"
_HEX_ADDRESS_PATTERN = (
    r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}|\p{XDigit}{2}(?::\p{XDigit}{2}){5}"
)
# The first two digits must match a major card network.
_CARD_PATTERN = (
    r"(?<!\d\.)(?:2[2-7]|3[04-8]|4\d|5[1-5]|6[0245])\d\d"
    r"(?:\d{9,15}+|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
)
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}+|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
_NATIONAL_ID_PATTERN = r"\d{3}-\d\d-\d{4}"
_PHONE_PATTERN = (
    r"\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
)

ENTITY_TYPES = (
    EntityType("email", _EMAIL_PATTERN, ".*@.*", ".", _generate_email),
    EntityType("ipv4", _IPV4_PATTERN, _IPV4_PATTERN, ".", _generate_ipv4),
    EntityType(
        "hex_address",
        _HEX_ADDRESS_PATTERN,
        _HEX_ADDRESS_PATTERN,
        _ALPHANUMERIC_PATTERN,
        _generate_code,
    ),
    EntityType("card", _CARD_PATTERN, _CARD_PATTERN, r"\d", _generate_card),
    EntityType(
        "iban", _IBAN_PATTERN, _IBAN_PATTERN, _ALPHANUMERIC_PATTERN, _generate_iban
    ),
    EntityType(
        "national_id",
        _NATIONAL_ID_PATTERN,
        _NATIONAL_ID_PATTERN,
        r"\d",
        _generate_number,
    ),
    EntityType(
        "phone",
        _PHONE_PATTERN,
        _PHONE_PATTERN,
        r"\d",
        _generate_number,
        kept=_COUNTRY_CODE_PATTERN,
    ),
    EntityType("name", None, _NAME_PATTERN, r"\p{L}", _generate_name),
    EntityType(
        "secret",
        rf"""{_KEY_PREFIX_PATTERN}(?:[A-Z]{{16}}|{_SECRET_PATTERN})"""
        rf"""|(?:(?<=["':=])|(?<=[:=] ))(?<={_SECRET_LABEL_PATTERN}){_SECRET_PATTERN}""",
        ".*",
        _ALPHANUMERIC_PATTERN,
        _generate_code,
        kept=f"^{_KEY_PREFIX_PATTERN}",
    ),
)


def mention_pattern(text: Column) -> Column:
    """Build the regular expression that matches the PII mentions in a text.

    A person's name is detected by a title or a known given name followed by a capitalised word.
    Each part of that name is then matched throughout the text, even where it appears alone.
    """
    titles = "|".join(TITLES.split())
    given_names = "|".join(" ".join(GIVEN_NAMES.values()).split())
    person_pattern = (
        rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}}){_WORD_START}"
        rf"(?:(?:(?:{titles})\.? ){{1,3}}|(?=(?:{given_names}) {_NAME_PATTERN}{_WORD_END}))"
        rf"({_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}){_WORD_END}"
    )
    person_names = array_join(regexp_extract_all(text, lit(person_pattern), 1), " ")
    name_parts = array_join(array_distinct(split(person_names, "[ -]")), "|")
    # Skip purely alphabetic words: they make up most of a text and never start a non-name mention.
    plain_word_guard = rf"(?:(?!\p{{L}}++[.,]?\s)|(?={_KEY_PREFIX_PATTERN}))"
    non_name_patterns = "|".join(
        entity_type.pattern for entity_type in ENTITY_TYPES if entity_type.pattern
    )
    return concat(
        lit(rf"{_WORD_START}(?:"),
        concat_ws(
            "|",
            lit(f"{plain_word_guard}(?:{non_name_patterns})"),
            nullif(name_parts, lit("")),
        ),
        lit(rf"){_WORD_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return a mention's `kind` and normalized `entity`, or null if its checksum is invalid."""

    def extract_entity(entity_type: EntityType) -> Column:
        chars = regexp_extract_all(
            regexp_replace(mention, entity_type.kept, ""), lit(entity_type.slot), 0
        )
        normalized = lower(array_join(chars, ""))
        return struct(lit(entity_type.name).alias("kind"), normalized.alias("entity"))

    def null_if_invalid(candidate: Column) -> Column:
        is_valid = (
            when(candidate["kind"] == "card", _luhn_sum(candidate["entity"]) % 10 == 0)
            .when(
                candidate["kind"] == "iban", _iban_remainder(candidate["entity"]) == 1
            )
            .otherwise(True)
        )
        return when(is_valid, candidate)

    cases = [
        when(mention.rlike(f"^(?:{t.shape})$"), extract_entity(t)) for t in ENTITY_TYPES
    ]
    return evaluate_once(coalesce(*cases), null_if_invalid)


def invent(kind: Column, entity: Column, seed: Column) -> Column:
    """Generate a surrogate of the same type and format, deterministically from the seed."""
    return coalesce(
        *[when(kind == t.name, t.invent(entity, seed)) for t in ENTITY_TYPES]
    )


def format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the original mention's punctuation and letter case to a surrogate."""

    def get_type_attribute(name: str) -> Column:
        return coalesce(*[when(kind == t.name, getattr(t, name)) for t in ENTITY_TYPES])

    def fill_template(template: Column) -> Column:
        def format_char(new_char: Column, index: Column) -> Column:
            old_char = get(template["slots"], index)
            cased_char = when(old_char != lower(old_char), upper(new_char)).otherwise(
                new_char
            )
            return concat_ws("", cased_char, get(template["gaps"], index + 1))

        formatted = array_join(transform(split(surrogate, ""), format_char), "")
        return concat_ws(
            "", regexp_substr(mention, prefix_pattern), template["gaps"][0], formatted
        )

    prefix_pattern = get_type_attribute("kept")
    body = regexp_replace(mention, prefix_pattern, lit(""))
    template = struct(
        regexp_extract_all(body, get_type_attribute("slot"), 0).alias("slots"),
        split(body, get_type_attribute("slot")).alias("gaps"),
    )
    return evaluate_once(template, fill_template)
