"""Pseudonymize PII with keyed, format-preserving surrogates, using only Spark SQL.

Each distinct entity in the corpus maps to one surrogate, which keeps its mentions consistent. A name of known gender is
replaced with a given name of the same script and gender, falling back to a synthetic name with a matching suffix when
those run low. Other values are randomized character by character, mapping digits to digits and vowels to vowels of the
same script. Non-identifying parts are preserved: country codes, top-level domains, key prefixes and gendered suffixes.
A candidate that collides with an assigned surrogate or a real entity in the corpus is regenerated.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamekin.llm.entities import (
    KEY_PREFIX,
    classify_mention,
    formatting_chars,
    mention_pattern,
)
from gamekin.llm.expressions import (
    collection_literal,
    temp_column_name,
    let,
    null_to_empty,
)
from gamekin.llm.people import GIVEN_NAMES, extract_name_words
from gamekin.operators.joins import skew_aware_join
from gamekin.sources.workspace import (
    checkpoint,
    create_local_table,
    stage,
    checkpoint_to_parquet,
)

# After this many collisions, each retry adds a character, so the search terminates even if a format is exhausted.
FORMAT_PRESERVING_ATTEMPTS = 8
# Number of attempts that sample from the given-name list for a name of known gender.
NAME_LIST_ATTEMPTS = 3
# Suffixes for synthetic given names, by script and gender.
NAME_SUFFIXES = {
    "Latin female": "na",
    "Latin male": "ro",
    "Cyrillic female": "на",
    "Cyrillic male": "ор",
    "Greek female": "να",
    "Greek male": "ος",
    "Arabic female": "ية",
    "Arabic male": "ان",
}
# (pattern, alphabet) pairs. A character's replacement is sampled from the first alphabet whose pattern it matches.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"[\p{IsArabic}&&\p{L}]", "ابتجحدرزسشعفقكلمنهوي"),
    (r"[\p{IsHebrew}&&\p{L}]", "אבגדהוזחטילמנסעפקרשת"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगचजतदनपबमयरलवशसह"),
    (r"\p{IsHan}", "安白成东方高华建金林明宁平青文新阳永云志"),
    (r"\p{IsHangul}", "경도민상서선성수영우원윤은재정준지진하현"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
# Patterns for the prefixes and suffixes that a surrogate preserves, by entity kind.
PRESERVED_PREFIXES = {
    "phone": r"\+[17]|\+\d\d|[01]",
    "card": r"\d",
    "iban": "[a-z]{2}",
    "secret": f"(?i){KEY_PREFIX}",
}
PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+",
    "name": "(?<=..)(?:[oe]va?|ová|sk[aiy]|dóttir|son|[оеё]ва?|ина?|ск(?:ая|ий)|ο[ςυ]|[αη]ς?)",
}


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_entities`` and ``entity_kinds`` (in mention order).

    Handles names, email and IP addresses, phone, card, account and social security numbers, and secrets. Mentions that
    differ only in case or formatting resolve to the same entity, and each keeps its own case and formatting.
    ``n_overlong`` counts mentions that got a longer surrogate because no unique one was found in the original format.

    Texts without mentions, including null and empty ones, are unchanged. Duplicate rows, rows with a null ``doc_id``
    and very long texts are processed normally. Empty input returns no rows. Other columns pass through unless their
    names collide with the added columns.

    Args:
        key: Secret that determines all surrogates. Anyone who knows it, or can read the job's query plans, can test
            guesses of the original values.
    """
    row_key_col = temp_column_name()
    mentions_col = temp_column_name()
    # Hash both into the join key: the ID avoids skew from duplicate texts, and the text separates rows sharing an ID.
    keyed = documents.withColumn(
        row_key_col,
        F.unhex(
            F.sha2(F.concat_ws(":", null_to_empty(_as_string("doc_id")), "text"), 256)
        ),
    )
    mentions = checkpoint_to_parquet(
        _extract_mentions(keyed.select(F.col(row_key_col).alias("row"), "text"))
    )
    with_surrogates = skew_aware_join(
        mentions, assign_surrogates(mentions, key), "entity"
    )

    formatted = _match_mention_format(
        F.col("mention"),
        _entity_value(F.col("surrogate")),
        formatting_chars(F.col("kind")),
    )
    entry = F.struct("place", "kind", formatted.alias("written"), "overlong")
    sorted_mentions = F.sort_array(F.collect_set(entry)).alias("mentions")
    mentions_by_row = with_surrogates.groupBy(F.col("row").alias(row_key_col)).agg(
        F.struct(F.max("names").alias("names"), sorted_mentions).alias(mentions_col)
    )
    joined = skew_aware_join(keyed, mentions_by_row, row_key_col, "left")

    names = F.col(mentions_col)["names"]
    replacements = F.col(mentions_col)["mentions"]
    segments = F.zip_with(
        F.split("text", mention_pattern(names)),
        replacements["written"],
        _append_replacement,
    )
    kinds = F.coalesce(replacements["kind"], F.array())
    text = F.when(F.col(mentions_col).isNull(), F.col("text")).otherwise(
        F.array_join(segments, "")
    )
    overlong_count = F.size(
        F.array_remove(F.coalesce(replacements["overlong"], F.array()), False)
    ).cast("long")
    output_columns = {
        "text": text,
        "n_entities": F.size(kinds).cast("long"),
        "entity_kinds": kinds,
        "n_overlong": overlong_count,
    }
    return joined.withColumns(output_columns).drop(row_key_col, mentions_col)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return a one-to-one ``(entity, surrogate, overlong)`` mapping for mentions whose ``entity`` is ``kind:value``.

    A name has a known gender if it is in the given-name list, or if all its mentions with a non-null ``role`` agree on
    one. When several entities generate the same available surrogate, it goes to the entity that sorts first.
    """
    assigned = create_local_table(
        entities.sparkSession, [], "entity string, surrogate string, overlong boolean"
    )
    known_genders = {
        f"name:{name}": gender
        for (_, gender), names in GIVEN_NAMES.items()
        for name in names.lower().split()
    }
    inferred_gender = F.when(
        F.min("role") == F.max("role"), F.nullif(F.min("role"), F.lit("surname"))
    )
    gender = F.coalesce(
        collection_literal(known_genders, "map<string, string>")[F.col("entity")],
        inferred_gender,
    )
    pending = stage(entities.groupBy("entity").agg(gender.alias("gender")))
    real_entities = pending.frame.select(F.col("entity").alias("surrogate"))
    secret = hashlib.sha256(key.encode()).hexdigest()
    for attempt in count():
        if not pending.rows:
            return assigned
        candidates = pending.frame.withColumn(
            "surrogate",
            _generate_candidate(F.col("entity"), F.col("gender"), secret, attempt),
        )
        reserved = real_entities.union(assigned.select("surrogate"))
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("surrogate")
        resolved = by_surrogate.agg(
            F.min("entity").alias("entity"),
            F.every(F.col("entity").isNotNull()).alias("free"),
        )
        is_overlong = F.lit(attempt >= FORMAT_PRESERVING_ATTEMPTS) & ~F.col(
            "entity"
        ).startswith("name:")
        accepted = checkpoint(
            resolved.filter("free").select("entity", "surrogate", is_overlong)
        )
        assigned = assigned.union(accepted)
        pending = stage(pending.frame.join(accepted, "entity", "left_anti"))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return ``(row, place, mention, kind, entity, role, names)``. ``names`` is set only on a row's first mention."""
    names = F.col("names")
    mention = F.col("mention")
    kind = F.col("kind")
    with_names = texts.withColumn(
        "parts", F.explode(F.array(extract_name_words("text")))
    ).withColumn("names", F.col("parts.word"))
    matches = F.posexplode(
        F.regexp_extract_all("text", mention_pattern(names), 0)
    ).alias("place", "mention")
    classified = with_names.select("row", "parts", "names", matches).withColumn(
        "kind", classify_mention(mention, names)
    )
    normalized_chars = F.filter(
        F.split(F.lower(mention), ""),
        lambda char: ~F.contains(formatting_chars(kind), char),
    )
    entity = F.concat_ws(":", kind, F.array_join(normalized_chars, ""))
    roles = F.array_compact(
        F.filter("parts", lambda part: part["word"] == mention)["role"]
    )
    role = F.when(F.size(roles) > 1, "surname").otherwise(F.get(roles, 0))
    output_columns = {
        "entity": entity,
        "role": role,
        "names": F.when(F.col("place") == 0, names),
    }
    return classified.withColumns(output_columns).drop("parts")


def _generate_candidate(
    entity: Column, gender: Column, secret: str, attempt: int
) -> Column:
    """Generate a candidate surrogate deterministically from the entity, gender, secret and attempt number."""
    kind = F.substring_index(entity, ":", 1)
    value = _entity_value(entity)
    extra_length = max(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    script = F.coalesce(
        *(
            F.when(value.rlike(rf"^\p{{Is{name}}}"), name)
            for name in dict(GIVEN_NAMES.keys())
        )
    )
    script_gender = F.concat(script, F.lit(" "), gender)

    def generate_given_name(seed: Column, randomized: Column) -> Column:
        if attempt >= NAME_LIST_ATTEMPTS:
            stem = F.left(randomized, F.greatest(F.length(randomized) - 2, F.lit(3)))
            return F.concat(
                stem,
                collection_literal(NAME_SUFFIXES, "map<string, string>")[script_gender],
            )
        pools = {
            " ".join(key): names.lower().split() for key, names in GIVEN_NAMES.items()
        }
        pool = collection_literal(pools, "map<string, array<string>>")[script_gender]
        return pool[_seeded_randint(F.size(pool), seed, F.lit(0))]

    def generate_value(seed: Column) -> Column:
        def finalize(randomized: Column) -> Column:
            return F.when(
                script_gender.isNotNull(), generate_given_name(seed, randomized)
            ).otherwise(_with_check_digits(kind, randomized))

        non_ipv4_value = let(
            _randomize_value(kind, value, seed, extra_length), finalize
        )
        return F.when(
            kind == "ipv4", _randomize_ip_address(value, seed, extra_length)
        ).otherwise(non_ipv4_value)

    return F.concat_ws(
        ":",
        kind,
        let(
            F.sha2(F.concat(F.lit(f"{secret}:{attempt}:"), entity), 256), generate_value
        ),
    )


def _randomize_value(
    kind: Column, value: Column, seed: Column, extra_length: int
) -> Column:
    def extract_affix(patterns: dict[str, str], anchor_template: str) -> Column:
        patterns_by_kind = {
            name: anchor_template.format(pattern) for name, pattern in patterns.items()
        }
        return null_to_empty(
            F.regexp_substr(
                value, collection_literal(patterns_by_kind, "map<string, string>")[kind]
            )
        )

    def randomize_char(char: Column, index: Column) -> Column:
        alphabet = F.when(is_hex & char.rlike("[a-f]"), "abcdef")
        for pattern, letters in ALPHABETS:
            alphabet = alphabet.when(char.rlike(pattern), letters)
        replacement = let(
            alphabet,
            lambda letters: F.substring(
                letters, _seeded_randint(F.length(letters), seed, index) + 1, 1
            ),
        )
        return F.coalesce(replacement, char)

    is_hex = kind.isin("secret", "ipv6") & value.rlike(r"^[\da-f:]+$")
    prefix = extract_affix(PRESERVED_PREFIXES, "^(?:{})")
    suffix = extract_affix(PRESERVED_SUFFIXES, "(?:{})$")
    body = F.substring(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    padding = F.when(kind.isin("name", "email"), "an" * extra_length).otherwise(
        "0" * extra_length
    )
    template_chars = F.split(F.concat(body, F.left(padding, F.lit(extra_length))), "")
    return F.concat(
        prefix, F.array_join(F.transform(template_chars, randomize_char), ""), suffix
    )


def _randomize_ip_address(value: Column, seed: Column, extra_attempts: int) -> Column:
    """Randomize each octet, preserving its digit count.

    Once the format-preserving attempts are exhausted, octets may take any value, and eventually more are appended.
    """

    def randomize_octet(octet: Column, index: Column) -> Column:
        low, high = (
            F.lit(bounds)[F.length(octet) - 1]
            for bounds in ([1, 10, 100], [10, 100, 256])
        )
        return _as_string(
            _seeded_randint(F.lit(256), seed, index)
            if extra_attempts
            else low + _seeded_randint(high - low, seed, index)
        )

    octets = F.split(
        F.concat(value, F.lit(".0" * (extra_attempts // FORMAT_PRESERVING_ATTEMPTS))),
        r"\.",
    )
    return F.array_join(F.transform(octets, randomize_octet), ".")


def _with_check_digits(kind: Column, value: Column) -> Column:
    """Recompute check digits so that card numbers pass the Luhn check and IBANs pass the mod-97 check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        number = digit.cast("int")
        return (
            F.when(index % 2 == 1, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(_as_string(remainder), F.conv(char, 36, 10)).cast("int") % 97

    digits = F.left(value, F.length(value) - 1)
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    card = F.concat(digits, _as_string(F.pmod(-luhn_sum, F.lit(10))))
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    iban = F.concat(country, F.lpad(_as_string(98 - remainder), 2, "0"), account)
    return F.when(kind == "card", card).when(kind == "iban", iban).otherwise(value)


def _match_mention_format(
    mention: Column, value: Column, format_chars: Column
) -> Column:
    """Format ``value`` to match the mention's case, with its formatting characters at the same positions."""

    def make_state(output: Column, remaining: Column) -> Column:
        return F.struct(output.alias("written"), remaining.alias("rest"))

    def append_char(acc: Column, char: Column) -> Column:
        output, remaining = acc["written"], acc["rest"]
        next_char = F.left(remaining, F.lit(1))
        cased_char = F.when(char == F.lower(char), next_char).otherwise(
            F.upper(next_char)
        )
        next_state = make_state(
            F.concat(output, cased_char), F.substr(remaining, F.lit(2))
        )
        return F.when(
            F.contains(format_chars, char),
            make_state(F.concat(output, char), remaining),
        ).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return F.concat(
            acc["written"],
            F.when(mention.rlike(r"\p{Ll}"), acc["rest"]).otherwise(
                F.upper(acc["rest"])
            ),
        )

    return F.aggregate(
        F.split(mention, ""), make_state(F.lit(""), value), append_char, finish
    )


def _seeded_randint(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _entity_value(entity: Column) -> Column:
    return F.split(entity, ":", 2)[1]


def _as_string(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def _append_replacement(gap: Column, replacement: Column) -> Column:
    return F.concat(gap, null_to_empty(replacement))
