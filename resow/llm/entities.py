"""Detect personal data (PII) and secrets in text using regular expressions and checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amanda Ana Anna Anne Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucia Margaret Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia Petra
        Priya Rachel Sabine Sarah Sofia Sophie Susan Ursula""",
    ("Latin", "male"): """
        Ahmed Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel
        David Edward François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen
        Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang""",
    ("Cyrillic", "female"): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""",
    ("Cyrillic", "male"): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей""",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης",
    ("Arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "أحمد حسن خالد علي عمر محمد يوسف",
    ("Hebrew", "female"): "אסתר לאה מרים רבקה רחל שרה",
    ("Hebrew", "male"): "אברהם דוד יוסף יעקב יצחק משה",
}
# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra السيد السيدة الدكتور".split()
# Keywords that precede a secret, and prefixes of well-known access key formats.
SECRET_WORDS = ("token", "secret", "password", "key")
SECRET_PREFIXES = ("AKIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-")
# Street name suffixes.
STREET_WORDS = ("Street", "Avenue", "Road", "Lane", "Boulevard")
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the first.
# Without the country's length, a short word after such an IBAN would be matched as part of it.
FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT BA EE KZ LT LU XK",
    5: "AD CZ ES MD PK RO SA SE SK TN VG",
    6: "AL AZ BY CY DO GT HU LB PL SV",
}

# The prefix of a national phone number: a country code of one to three digits, or a trunk zero.
DIAL_PREFIX_PATTERN = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?[ .(\-]*0?"
# Entity kinds whose separators are not significant.
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")

_KNOWN_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
# Skip caseless scripts: there is no way to tell whether the word after a given name is a surname.
_GIVEN_NAME = f"(?:{'|'.join(filter(str.istitle, _KNOWN_GIVEN_NAMES))})"
_GIVEN_NAME_UPPERCASE = _GIVEN_NAME.upper()
_TITLE = f"(?:{'|'.join(TITLES)})"
_CAPITALISED = rf"(?!{_TITLE}(?!\p{{L}}))(?:O'|Mc|Mac)?\p{{Lu}}\p{{Ll}}++"
_UPPERCASE = r"(?:O')?\p{Lu}{2,}+"
_UNSPACED = r"[\p{IsHan}\p{IsKatakana}\p{IsHangul}]"
_CASELESS = (
    rf"(?!{_TITLE}(?!\p{{L}})|{_UNSPACED})\p{{Lo}}[\p{{Lo}}\p{{M}}&&[^{_UNSPACED}]]++"
)
_NAME = rf"(?:\p{{Lu}}\. ?){{0,3}}{_CAPITALISED}(?:-{_CAPITALISED})?"
_NAME_UPPERCASE = rf"(?:\p{{Lu}}\. ?){{0,3}}{_UPPERCASE}(?:-{_UPPERCASE})?"
_EMAIL_LOCAL_CHAR = r"[\p{L}\d._%+\-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_PART = r"[\w+/\-]++"
_SECRET_CHAR = r"[\w+/.\-]"
_HEX = r"[\da-fA-F]"
_HEXTETS = rf"{_HEX}{{1,4}}+(?::{_HEX}{{1,4}}+)"
# Compressed addresses need a global or local prefix, to avoid matching slices and scopes in code.
_IPV6_START = rf"(?=(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80):)(?!\d+::)"
_FULL_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]{{4}}){{{groups}}}"
    for groups, countries in FULL_IBAN_GROUPS.items()
)

# The pattern for each entity kind, ignoring context. A mention gets the first kind that matches.
ENTITY_PATTERNS = {
    # The local part is unbounded when matched from the start of a token. Matches that start
    # mid-token have a length limit, which keeps the search linear.
    "email": (
        rf"(?=[\p{{L}}\d_])(?:(?<![.%+\-]){_EMAIL_LOCAL_CHAR}++|(?<=[.%+\-]){_EMAIL_LOCAL_CHAR}{{1,128}}+)"
        r"@(?:[\p{L}\d\-]{1,63}+\.){1,127}\p{L}{2,63}"
    ),
    "iban": _FULL_IBAN + r"|[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTETS}{{7}}|{_IPV6_START}{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}}",
    "mac": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
    "street": rf"[1-9]\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{'|'.join(STREET_WORDS)})",
    "phone": (
        r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)[ .\-]?\d{3,4}[ .\-]?|\d{3}[ .\-]\d{3}[ .\-])\d{4}"
        r"|\+\d(?:[ \-]?\d){7,14}"
    ),
    "secret": (
        rf"(?={_SECRET_CHAR}{{16}})"
        rf"(?:{'|'.join(SECRET_PREFIXES)}|(?={_SECRET_CHAR}*?\d)(?={_SECRET_CHAR}*?[A-Za-z]))"
        rf"{_SECRET_PART}(?:\.{_SECRET_PART})*+"
    ),
    "name": r"[\p{L}\p{M}' .\-]+",
}

# Cheap lookaheads guard the branches so that the full patterns are not tried at every word.
_NON_NAME_ENTITIES = (
    rf"{ENTITY_PATTERNS['email']}"
    rf"|(?={_SECRET_CHAR}{{16}})(?:(?={'|'.join(SECRET_PREFIXES)})"
    rf"""|(?<=(?i:{"|".join(SECRET_WORDS)})["']? ?[=:] ?["']?)){ENTITY_PATTERNS["secret"]}"""
    rf"|(?={_HEX}{{1,4}}+:)(?:{ENTITY_PATTERNS['ipv6']}|{ENTITY_PATTERNS['mac']})"
    rf"|{ENTITY_PATTERNS['street']}"
    rf"|(?=[\d+(])(?:{ENTITY_PATTERNS['card']}|{ENTITY_PATTERNS['ssn']}|{ENTITY_PATTERNS['ip']}|{ENTITY_PATTERNS['phone']})"
    rf"|(?=[A-Z]{{2}}\d)(?:{ENTITY_PATTERNS['iban']})"
)
_NAMES = (
    rf"(?=\p{{Lu}}\p{{L}}{{1,12}}+ \p{{Lu}})(?:{_GIVEN_NAME}(?: {_NAME}){{1,3}}"
    rf"|(?:{_GIVEN_NAME_UPPERCASE} ){{1,2}}{_NAME_UPPERCASE})"
    rf"|(?=[\p{{Lu}}\p{{Lo}}])(?<=(?<!\p{{L}}){_TITLE}\.? )(?:{_NAME}(?: {_NAME}){{0,2}}"
    rf"|{_NAME_UPPERCASE}|{_UNSPACED}{{1,4}}|{_CASELESS}(?: {_CASELESS})?)"
)
_with_word_boundaries = r"(?<![\p{{L}}\d_])(?:{})(?![\p{{L}}\d_])".format

# Matches entity mentions in free text. Names and most secrets require surrounding context.
MENTION_PATTERN = _with_word_boundaries(f"{_NON_NAME_ENTITIES}|{_NAMES}")
_NAME_WORD = f"{_CAPITALISED}|{_UPPERCASE}|{_CASELESS}"


def name_parts(name: Column) -> Column:
    """Split a name into lowercase words, dropping initials."""
    words = F.regexp_extract_all(name, F.lit(f"{_NAME_WORD}|{_UNSPACED}+"), 0)
    return F.transform(words, lambda word: F.lower(word))


def name_search_agg(parts: Column) -> Column:
    """Aggregate a text's name parts so ``build_mention_pattern`` can match every occurrence."""
    unspaced = F.sort_array(
        F.collect_set(F.when(parts.rlike(f"^{_UNSPACED}"), parts)), asc=False
    )
    return F.array_join(
        F.transform(unspaced, lambda part: F.concat(F.lit("|"), part)), ""
    )


def build_mention_pattern(name_search: Column) -> Column:
    """Build a regex that matches entity mentions and any word that could be part of a name.

    ``name_search`` comes from ``name_search_agg``. If it is null, use ``MENTION_PATTERN`` instead.
    """
    extended_pattern = F.concat(
        F.lit(_with_word_boundaries(f"{_NON_NAME_ENTITIES}|{_NAME_WORD}")), name_search
    )
    return F.coalesce(extended_pattern, F.lit(MENTION_PATTERN))


def classify_mention(mention: Column) -> Column:
    """Return the entity kind, or null for a number that matches but fails its checksum."""
    checksum_valid = {
        "card": luhn_sum(keep_alphanumeric(mention)) % 10 == 0,
        "iban": iban_remainder(keep_alphanumeric(mention)) == 1,
    }
    return F.coalesce(
        *(
            F.when(
                mention.rlike(f"^(?:{pattern})$"),
                F.when(checksum_valid.get(kind, F.lit(True)), kind),
            )
            for kind, pattern in ENTITY_PATTERNS.items()
        )
    )


def classify_name_part(part: Column) -> Column:
    """Classify a lowercase name part as 'given_name' if it is a known one, else as 'surname'."""
    return F.when(
        part.isin(*map(str.lower, _KNOWN_GIVEN_NAMES)), "given_name"
    ).otherwise("surname")


def canonicalize(kind: Column, mention: Column) -> Column:
    """Normalise a mention by lowercasing it and stripping separators from numeric kinds.

    Phone numbers are reduced to the national number.
    """
    without_prefix = F.substr(mention, F.length(extract_dial_prefix(kind, mention)) + 1)
    without_separators = F.regexp_replace(without_prefix, r"[ .()+\-]", "")
    return F.lower(
        F.when(kind.isin(*NUMERIC_KINDS), without_separators).otherwise(mention)
    )


def extract_dial_prefix(kind: Column, mention: Column) -> Column:
    """Return a phone number's dial prefix, or an empty string for other entity kinds."""
    return F.when(
        kind == "phone", F.regexp_extract(mention, DIAL_PREFIX_PATTERN, 0)
    ).otherwise("")


def keep_alphanumeric(text: Column) -> Column:
    """Remove all characters except letters and digits."""
    return F.regexp_replace(text, r"[^\p{L}\d]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum, which is a multiple of ten for a valid card number."""

    def luhn_term(character: Column, position: Column) -> Column:
        scaled = character.try_cast("int") * (position % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value)


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
