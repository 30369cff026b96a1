"""Pseudonymize personal data with format-preserving surrogates, using only DataFrame operations.

An entity is a kind and a canonical value, independent of formatting. Each distinct entity in the
corpus gets one surrogate, derived from a keyed hash and formatted to match each mention.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.llm import entities
from resow.llm.documents import DOC_KEY, Documents
from resow.scaling.lookup import Lookup
from resow.storage.scratch import Stage, temporary_tables

DIGITS = "0123456789"
# Replacement alphabet for each character class. The first matching class is used.
ALPHABETS = {
    r"\d": DIGITS,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחלמנסקרשת",
    r"\p{IsHiragana}": "かきこさしたとなのまみもりわ",
    r"\p{IsKatakana}": "カキコサシタトナノマミモリワ",
    r"\p{IsHangul}": "김이박최정강민서준지현우",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Prefixes and suffixes that surrogates preserve: country code, phone or card network, address
# range, top-level domain, street type, and gendered surname endings.
PRESERVED_PREFIX_PATTERNS = {
    "phone": r"^\d",
    "card": r"^\d",
    "iban": "^..",
    "ipv6": "^[^:]+",
    "secret": f"^({'|'.join(entities.SECRET_PREFIXES).lower()})",
}
PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.\p{L}+$",
    "street": f" ({'|'.join(entities.STREET_WORDS).lower()})$",
    "surname": "(?<=..)([оеё]ва?|ина?|ск(ий|ая)|ος|ου|ης|sk[ia]|[oe]v[aá]?)$",
}
# After this many collisions, assume the format's value space is saturated and try a wider format.
ATTEMPTS_PER_LENGTH = 12
# Kinds that remain valid when lengthened. IP addresses instead fall back to any four octets.
EXTENDABLE_KINDS = ("surname", "email", "secret", "street")
# Reaching this limit indicates that over 90% of a fixed format's value space is in use.
MAX_ATTEMPTS = 200
ENTITY_KEY = ["kind", "value"]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and list the kinds in order in ``entity_kinds``.

    See ``entities`` for what is detected. Surrogates preserve the mention's length, separators,
    case and script, checksum validity where applicable, and the gender of names. Length changes
    only for given names, or after more than ``ATTEMPTS_PER_LENGTH`` collisions. Raises ValueError
    if a fixed format's value space is exhausted.

    Once a name is detected in a document, each of its parts is replaced wherever it appears in that
    document capitalized or in a caseless script. Initials are left unchanged.

    All mentions of an entity get the same surrogate across documents, and distinct entities get
    distinct surrogates. No surrogate equals a value detected in the corpus, except for given names,
    which are permuted. The same key yields the same surrogates in another corpus, barring
    collisions. The key is visible in Spark query plans and logs, so treat those as sensitive too.

    Texts that are null, empty or contain no entities are returned unchanged. A very long text is
    scanned in a single task, and secrets of any length are replaced in full. See ``documents`` for
    the handling of id edge cases, duplicate rows, extra columns and empty tables.
    """
    corpus = Documents.of(docs)
    with temporary_tables(docs.sparkSession) as stage:
        mentions, name_searches = find_mentions(corpus.texts, stage)
        surrogates = assign_surrogates(
            mentions.select(*ENTITY_KEY).dropna(), key, stage
        )
        replacement = F.coalesce(
            _match_mention_format(F.col("surrogate"), F.col("mention")), "mention"
        )
        edit = F.struct("position", "kind", replacement.alias("written"))
        edits = (
            Lookup.of_stored(surrogates)
            .join_to(mentions, ENTITY_KEY)
            .select(*DOC_KEY, edit.alias("edit"))
        )
        edits_by_doc = edits.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_list("edit")).alias("edits")
        )
        rows = corpus.joined(edits_by_doc.join(name_searches, DOC_KEY, "left"))

    unmatched_segments = F.split(
        "text", entities.build_mention_pattern(F.col("search"))
    )
    parts = F.zip_with(
        unmatched_segments,
        "edits.written",
        lambda segment, new_text: F.concat_ws("", segment, new_text),
    )
    return corpus.result(
        rows,
        text=F.when(F.isnull("edits"), F.col("text")).otherwise(F.concat_ws("", parts)),
        entity_kinds=F.array_compact(F.coalesce("edits.kind", F.array())),
    )


def find_mentions(texts: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Find each ``mention`` in keyed texts, with its ordinal ``position``, ``kind`` and ``value``.

    Texts containing a name get a second pass for candidate name parts. Candidates that are not name
    parts have a null kind. The second DataFrame holds the ``search`` for each of these texts.
    """
    first_pass = stage(_extract_mentions(texts, F.lit(entities.MENTION_PATTERN)))
    name_parts = F.explode(entities.name_parts(F.col("mention"))).alias("value")
    names = first_pass.filter("kind = 'name'").select(*DOC_KEY, name_parts).distinct()
    name_searches = stage(
        names.groupBy(*DOC_KEY).agg(
            entities.name_search_agg(F.col("value")).alias("search")
        )
    )
    if name_searches.isEmpty():
        return first_pass, name_searches

    search_lookup = Lookup.of_stored(name_searches)
    classified_parts = names.withColumn(
        "part", entities.classify_name_part(F.col("value"))
    )
    kind = F.when(F.col("kind") == "name", F.col("part")).otherwise(F.col("kind"))
    second_pass = (
        _extract_mentions(
            search_lookup.join_to(texts, DOC_KEY, "inner"),
            entities.build_mention_pattern(F.col("search")),
        )
        .join(classified_parts, [*DOC_KEY, "value"], "left")
        .withColumn("kind", kind)
        .drop("part")
    )
    return (
        search_lookup.join_to(first_pass, DOC_KEY, "left_anti").unionByName(
            stage(second_pass)
        ),
        name_searches,
    )


def _extract_mentions(texts: DataFrame, pattern: Column) -> DataFrame:
    matches = F.posexplode(F.regexp_extract_all("text", pattern, 0))
    return (
        texts.select(*DOC_KEY, matches.alias("position", "mention"))
        .distinct()
        .withColumn("kind", entities.classify_mention(F.col("mention")))
        .withColumn("value", entities.canonicalize(F.col("kind"), F.col("mention")))
    )


def assign_surrogates(
    detected_entities: DataFrame, key: bytes, stage: Stage
) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``kind`` and ``value``.

    A candidate is rejected if it is a real value, is already assigned, or is also generated for a
    smaller value. Only entities with rejected candidates are retried.
    """
    pending = stage(detected_entities.distinct())
    reserved = pending.filter("kind != 'given_name'").withColumnRenamed(
        "value", "surrogate"
    )
    assignments = []
    for attempt in range(MAX_ATTEMPTS + 1):
        message = F.concat_ws(":", "kind", F.lit(attempt), "value")
        candidates = _propose_surrogates(
            pending.withColumn("seed", hmac_sha256(key, message)), key, attempt
        )
        accepted = stage(
            candidates.groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
            .join(
                reserved.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left"
            )
            .filter("taken IS NULL")
            .drop("taken")
        )
        assignments.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = stage(pending.join(accepted, ENTITY_KEY, "left_anti"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise ValueError(
        f"too few values of the kind {pending.first().kind!r} are left for surrogates"
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def _propose_surrogates(
    seeded_entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    """Derive a candidate ``surrogate`` in canonical form from each entity's ``seed``."""
    kind = F.col("kind")
    value = F.col("value")
    randomized = F.col("drawn")
    prefix = _extract_preserved_part(PRESERVED_PREFIX_PATTERNS)
    suffix = _extract_preserved_part(PRESERVED_SUFFIX_PATTERNS)
    body = F.substr(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    pad_char = F.when(
        kind.isin(*EXTENDABLE_KINDS),
        F.right(entities.keep_alphanumeric(body), F.lit(1)),
    )
    padding = F.repeat(pad_char.otherwise(""), max(attempt - ATTEMPTS_PER_LENGTH, 0))
    randomized_expr = F.concat(
        prefix, _randomize_characters(F.concat(body, padding)), suffix
    )

    card_payload = F.left(randomized, F.length(randomized) - 1)
    luhn_check_digit = F.pmod(
        -entities.luhn_sum(F.concat(card_payload, F.lit("0"))), 10
    )
    iban_check_digits = 98 - entities.iban_remainder(
        F.overlay(randomized, F.lit("00"), 3)
    )
    randomize_octet = (
        _random_same_length_octet if attempt <= ATTEMPTS_PER_LENGTH else _random_octet
    )
    ip_address = F.array_join(F.transform(F.split(value, r"\."), randomize_octet), ".")
    surrogate = (
        F.when(kind == "given_name", _build_given_name_map(key)[value])
        .when(kind == "card", F.concat(card_payload, luhn_check_digit.cast("string")))
        .when(
            kind == "iban",
            F.overlay(randomized, F.lpad(iban_check_digits.cast("string"), 2, "0"), 3),
        )
        .when(kind == "ip", ip_address)
        .when(kind == "street", F.regexp_replace(randomized, "^0", "1"))
        .otherwise(randomized)
    )
    return seeded_entities.withColumn("drawn", randomized_expr).select(
        *ENTITY_KEY, surrogate.alias("surrogate")
    )


def _extract_preserved_part(patterns: dict[str, str]) -> Column:
    parts = (
        F.when(F.col("kind") == kind, F.regexp_extract("value", pattern, 0))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*parts, F.lit(""))


def _seeded_random_int(position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(position, "seed"), n_choices).cast("int")


def _randomize_characters(text: Column) -> Column:
    """Randomize each letter and digit within its character class, keeping hex values valid."""
    is_hex = F.col("kind").isin("secret", "ipv6", "mac") & F.col("value").rlike(
        r"^[\da-f:\-]+$"
    )

    def randomize_with(alphabets: dict[str, str]) -> Column:
        def randomize_character(character: Column, position: Column) -> Column:
            branches = (
                F.when(character.rlike(pattern), chars)
                for pattern, chars in alphabets.items()
            )
            alphabet = F.coalesce(*branches, character)
            return F.substr(
                alphabet, _seeded_random_int(position, F.length(alphabet)) + 1, F.lit(1)
            )

        return F.array_join(F.transform(F.split(text, ""), randomize_character), "")

    randomized_hex = randomize_with({r"\d": DIGITS, "[a-f]": "abcdef"})
    return F.when(is_hex, randomized_hex).otherwise(randomize_with(ALPHABETS))


def _random_octet(_: Column, position: Column) -> Column:
    return _seeded_random_int(position, F.lit(256)).cast("string")


def _random_same_length_octet(octet: Column, position: Column) -> Column:
    """Return a random number below 256 with the same number of digits as ``octet``."""
    min_value = F.get(F.lit([0, 10, 100]), F.length(octet) - 1)
    n_choices = F.get(F.lit([10, 90, 156]), F.length(octet) - 1)
    return (min_value + _seeded_random_int(position, n_choices)).cast("string")


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next of the same script and gender, in cyclic HMAC order."""
    entries = []
    for names in entities.GIVEN_NAMES.values():
        ordered_names = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        entries += map(
            ":".join,
            zip(ordered_names, ordered_names[1:] + ordered_names[:1], strict=True),
        )
    return F.str_to_map(F.lit(",".join(entries)))


def _match_mention_format(surrogate: Column, mention: Column) -> Column:
    """Apply the mention's separators and letter case to the surrogate."""

    def match_case(new_char: Column, original_char: Column) -> Column:
        return F.when(
            original_char != F.lower(original_char), F.upper(new_char)
        ).otherwise(new_char)

    is_numeric = F.col("kind").isin(*entities.NUMERIC_KINDS)
    formatted = F.when(is_numeric, _restore_separators(surrogate, mention)).otherwise(
        surrogate
    )
    case_matched = F.array_join(
        F.zip_with(F.split(formatted, ""), F.split(mention, ""), match_case), ""
    )
    return F.when(mention == F.upper(mention), F.upper(formatted)).otherwise(
        case_matched
    )


def _restore_separators(number: Column, mention: Column) -> Column:
    """Insert the mention's separators into an unformatted number (a few dozen characters at most)."""
    chars = F.concat(
        entities.keep_alphanumeric(
            entities.extract_dial_prefix(F.col("kind"), mention)
        ),
        number,
    )

    def replace_character(character: Column, position: Column) -> Column:
        char_index = F.length(entities.keep_alphanumeric(F.left(mention, position + 1)))
        is_separator = entities.keep_alphanumeric(character) == ""
        return F.when(is_separator, character).otherwise(
            F.substr(chars, char_index, F.lit(1))
        )

    return F.array_join(F.transform(F.split(mention, ""), replace_character), "")
