"""Personal data and secrets replaced by surrogates of the same kind and look.

A surrogate is computed from the entity and a key alone, so an entity gets the
same one in every document and in every run. For each kind the mapping is a
permutation of all strings of the same shape: two entities never share a
surrogate, and none keeps its own. Everything is done by SQL expressions and
joins: each distinct entity is replaced once, then each text with entities is
put together anew.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored

#: Titles by gender, in Latin, Cyrillic and Greek script.
WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|госпожа|Госпожа|κυρία|Κυρία"
MEN = "Mr|Sir|Herr|Monsieur|Señor|Sr|Signor|господин|Господин|κύριος|Κύριος"
#: Titles of women and men alike.
ANYONE = "Dr|Dra|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesor|Profesora|доктор|Доктор|профессор|Профессор|δρ|Δρ"
TITLES = rf"(?:(?:{WOMEN}|{MEN}|{ANYONE})\.?\s)++"
#: A part of a name, as in Smith, McDonald, O'Brien or d'Arcy; the words left out begin sentences.
NAME_PART = (r"(?!(?:The|This|That|These|Those|He|She|It|They|We|You|In|On|At|As|An|And|But|For|If|When|Der|Die|Das|Er|Sie|Es|Und|Le|Les|Il|Elle|Et|El|Ella)(?![\p{L}\p{M}'’]| \p{Lu}))"
             r"(?:(?:\p{Lu}|[dl])['’]\p{L}|\p{Lu})[\p{L}\p{M}]++")
#: What comes before such a part: initials, and words that stay as they are.
BEFORE_PART = r"(?:(?:van|von|zu|der|den|ter|ten|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn) |\p{Lu}\.[ -]?)*+"
#: What a surrogate first name ends with, in the three scripts.
ENDINGS = {"woman": ("a", "а", "α"), "man": ("o", "ор", "ος")}

#: A character is replaced by one of the same group.
HEX = ["0123456789abcdef", "ABCDEF"]
TEXT = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýßœ",
        "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
#: In names, vowels stay vowels.
NAMES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäåæèéêëìíîïòóôõöøùúûüýœ", "çñß",
         "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
         "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
#: Chinese characters replace each other too, by their numbers.
HAN = "一龥"
#: All characters that have a group, for use inside brackets of a pattern.
REPLACEABLE = "".join(TEXT) + "-".join(HAN)

#: What each kind looks like. An entity is of the first kind that matches.
KINDS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    # A masked value such as ******** has nothing to replace and is no secret.
    "secret": r"""(?<![\p{L}\d])(?i:token|secret|api[_-]?key|password|passwd|pwd)["']?\s{0,2}[:=]\s{0,2}["']?"""
              rf"""(?=[^\s"',;{REPLACEABLE}]*+[{REPLACEABLE}])[^\s"',;]{{8,}}+""",
    "access_key": r"(?<![\p{L}\d])(?:AKIA|ASIA)[A-Z0-9]{16}(?![\p{L}\d])",
    "ip": r"(?<![\p{L}\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\p{L}\d.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})(?![\p{L}\d])",
    "phone": r"(?<![\p{L}\d.])(?:\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?![\p{L}\d])",
    "ssn": r"(?<![\p{L}\d.-])\d{3}-\d{2}-\d{4}(?![\p{L}\d-])",
    "person": rf"(?<![\p{{L}}\d]){TITLES}{BEFORE_PART}{NAME_PART}(?:[ -]{BEFORE_PART}{NAME_PART})*+",
}
#: None begins inside a word, so most places are passed over after one look.
ANY = r"(?<![\p{L}\d])(?:" + "|".join(KINDS.values()).replace(r"\1", "[ -]").replace("([ -])", "[ -]") + ")"


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("\x1f", *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)


def number(hexadecimal: Column, at: Column | int = 0) -> Column:
    """Four of a digest's hexadecimal digits as a number."""
    return F.conv(hexadecimal.substr(F.lit(1) + F.lit(at) * 4 % 60, F.lit(4)), 16, 10).cast("int")


def shifted(text: Column, by: Column, groups: list[str], never_same: bool = False) -> Column:
    """Each character moved on within its group by a number from the digest ``by``; others stay."""

    def move(char: Column, i: Column) -> Column:
        first, n = ord(HAN[0]), ord(HAN[1]) - ord(HAN[0]) + 1
        step = number(by, i) % (n - 1) + 1 if never_same else number(by, i)
        to = F.when(char.between(*HAN), F.decode(F.unhex(F.hex((F.ascii(char) - first + step) % n + first)), "UTF-16BE")).otherwise(char)
        for group in groups:
            n, at = len(group), F.instr(F.lit(group), char)
            step = number(by, i) % (n - 1) + 1 if never_same else number(by, i)
            to = F.when(at > 0, F.lit(group).substr((at - 1 + step) % n + 1, F.lit(1))).otherwise(to)
        return to

    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), move), ""))


def with_permuted(df: DataFrame, name: str, text: Column, groups: Column, tweak: Column, key: str) -> DataFrame:
    """``df`` with column ``name``: a keyed permutation of the strings that have the shape of ``text``.

    The first half moves by a digest of the rest, the second half by one of the
    new first half, and the last character by one of all others and never by
    nothing. Each step can be undone, so different strings stay different.
    Characters without a group stay; those at the end don't count as the last.
    ``groups`` says which characters replace each other: hex, name or text.
    """
    last, n = F.col("last_"), F.length("old_")

    def moved(part: str, *others: Column, never_same: bool = False) -> DataFrame:
        known = df.withColumn("by_", digest(key, part, F.col("tweak_"), *others))
        return known.withColumn(part, F.when(F.col("groups_") == "hex", shifted(F.col(part), F.col("by_"), HEX, never_same)).when(
            F.col("groups_") == "name", shifted(F.col(part), F.col("by_"), NAMES, never_same)).otherwise(
            shifted(F.col(part), F.col("by_"), TEXT, never_same)))

    df = df.withColumns({"old_": F.regexp_replace(text, f"[^{REPLACEABLE}]++$", ""), "groups_": groups, "tweak_": tweak})
    df = df.withColumn("tail_", F.substring(text, n + 1, F.length(text)))
    half = F.floor((n - 1) / 2).cast("int")
    df = df.withColumns({"left_": F.col("old_").substr(F.lit(1), half), "right_": F.col("old_").substr(half + 1, n - 1 - half),
                         "last_": F.col("old_").substr(n, F.lit(1))})
    df = moved("left_", F.col("right_"), last)
    df = moved("right_", F.col("left_"), last)
    df = moved("last_", F.col("left_"), F.col("right_"), never_same=True)
    return df.withColumn(name, F.concat("left_", "right_", "last_", "tail_")).drop("old_", "tail_", "groups_", "tweak_", "left_", "right_", "last_", "by_")


def in_format(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced in turn."""
    return F.array_join(F.zip_with(F.split(entity, "[0-9]"), F.split(digits, ""), lambda between, d: F.concat(between, F.coalesce(d, F.lit("")))), "")


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers, counted from the last digit."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda s, x: s + x)


def name_words(titled: Column, name: Column | None = None) -> Column:
    """The words of a ``titled`` name, or of the surrogate ``name`` with the same title, each with the separator after it."""
    name = titled if name is None else name
    return F.split(name.substr(F.length(F.regexp_extract(titled, f"^{TITLES}", 0)) + 1, F.length(name)), r"(?<=[ -])|(?<=\.)(?! )")


def kind(entity: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(found)
    return found


def surrogates(found: DataFrame, key: str) -> DataFrame:
    """``(entity, kind, original, surrogate)`` for rows of ``(entity)``.

    ``original`` is the same for all spellings of an entity: separators in
    numbers, leading zeros and case in addresses don't matter. What stays as it was:

    - card: the first digit, the separators, and whether the check digit is right
    - phone: country code, first digit of the area, exchange, separators
    - ip: the first number, which tells the kind of network
    - email: the top-level domain, below ``.example``, which is never in use
    - secret, access_key: what introduces the secret; hexadecimal ones stay so
    - person: the title, the script, the length and words like "van"; a first
      name ends as the title's gender asks. Each part of a name is mapped on its
      own, so later mentions of some parts fit.
    """
    e, k, digits = F.col("entity"), F.col("kind"), F.col("digits_")
    n = F.length(digits)
    df = found.withColumn("kind", kind(e)).withColumn("digits_", F.regexp_replace(e, "[^0-9]", "")).withColumn(
        "original", F.when(k.isin("card", "phone", "ssn"), digits).when(k == "email", F.lower(e)).when(
            k == "ip", F.array_join(F.transform(F.split(e, r"\."), lambda x: x.cast("int").cast("string")), ".")).otherwise(e))

    # A row for each word of a name, and one for any other entity.
    df = df.withColumn("words_", F.when(k == "person", name_words(e)).otherwise(F.array(F.lit("")))).select(
        "*", F.posexplode("words_").alias("nth_", "word_"))
    word, family = F.col("word_"), F.col("nth_") == F.size("words_") - 1

    # The part of every entity that is permuted, and what stays beside it.
    domain = F.substring_index(F.lower(e), "@", -1)
    top = F.substring_index(domain, ".", -1)
    value = F.regexp_extract(e, r"""[:=]\s*["']?(.*)$""", 1)
    free = (F.when(k == "card", digits.substr(F.lit(2), n - 2))
            .when((k == "phone") & (n >= 10), F.concat(digits.substr(n - 8, F.lit(2)), digits.substr(-4, 4)))
            .when(k == "phone", digits.substr(-4, 4)).when(k == "ssn", digits)
            .when(k == "email", F.substring_index(F.lower(e), "@", 1)).when(k == "secret", value)
            .when(k == "access_key", e.substr(5, 16)).when((k == "person") & family, word).otherwise(""))
    kept = (F.when(k == "card", digits.substr(1, 1))
            .when((k == "phone") & (n >= 10), F.concat_ws(" ", digits.substr(F.lit(1), n - 9), digits.substr(n - 6, F.lit(3))))
            .when(k == "phone", digits.substr(F.lit(1), n - 4)).when(k == "email", domain).otherwise(""))
    groups = F.when((k == "secret") & value.rlike("^[0-9a-fA-F]+$"), "hex").when(k == "person", "name").otherwise("text")
    df = with_permuted(df, "new_", free, groups, F.concat_ws(" ", k, kept), key)

    # Addresses have a second part, the domain. First names are mapped like it.
    second = F.when(k == "email", domain.substr(F.lit(1), F.length(domain) - F.length(top) - 1)).when(
        (k == "person") & ~family & word.rlike(r"^(?:\p{Lu}|[dl]['’])"), F.regexp_replace(word, "[ -]$", "")).otherwise("")
    df = with_permuted(df, "second_", second, F.when(k == "person", "name").otherwise("text"), F.concat(k, F.lit(" 2")), key)

    for i, part in enumerate("abcd"):
        df = df.withColumn(part, F.when(k == "ip", F.split(e, r"\.")[i].cast("int")))
    df = df.withColumn("b", (F.col("b") + number(digest(key, "b", F.concat_ws(".", "a", "c", "d")))) % 256)
    df = df.withColumn("c", (F.col("c") + number(digest(key, "c", F.concat_ws(".", "a", "b", "d")))) % 256)
    df = df.withColumn("d", (F.col("d") + 1 + number(digest(key, "d", F.concat_ws(".", "a", "b", "c"))) % 255) % 256)

    new = F.col("new_")
    checked = F.pmod(digits.substr(-1, 1).cast("int") + luhn_sum(digits) - luhn_sum(F.concat(digits.substr(1, 1), new, digits.substr(-1, 1))), F.lit(10))
    numbers = (F.when(k == "card", F.concat(digits.substr(1, 1), new, checked.cast("string")))
               .when((k == "phone") & (n >= 10), F.concat(digits.substr(F.lit(1), n - 9), new.substr(1, 2), digits.substr(n - 6, F.lit(3)), new.substr(3, 4)))
               .when(k == "phone", F.concat(digits.substr(F.lit(1), n - 4), new)).otherwise(new))
    script = F.when(e.rlike(r"\p{IsCyrillic}$"), 2).when(e.rlike(r"\p{IsGreek}$"), 3).otherwise(1)
    woman, man = (F.element_at(F.array(*map(F.lit, ENDINGS[g])), script) for g in ("woman", "man"))
    ending = F.when(word.rlike(r"^\p{Lu}\."), "").when(e.rlike(f"^(?:{WOMEN})[.\\s]"), woman).when(e.rlike(f"^(?:{MEN})[.\\s]"), man).otherwise("")
    name = F.when(family, new).when(F.col("second_") == "", word).otherwise(F.concat("second_", ending, F.regexp_extract(word, "[ -]$", 0)))
    pieces = df.select("entity", "kind", "original", "nth_", (
        F.when(k.isin("card", "phone", "ssn"), in_format(e, numbers))
        .when(k == "email", F.concat(new, F.lit("@"), "second_", F.lit("."), top, F.lit(".example")))
        .when(k == "secret", F.concat(e.substr(F.lit(1), F.length(e) - F.length(value)), new))
        .when(k == "access_key", F.concat(e.substr(1, 4), new))
        .when(k == "ip", F.concat_ws(".", "a", "b", "c", "d"))
        .when(k == "person", F.concat(F.when(F.col("nth_") == 0, F.regexp_extract(e, f"^{TITLES}", 0)).otherwise(""), name))).alias("piece_"))
    return pieces.groupBy("entity", "kind", "original").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("nth_", "piece_")))["piece_"], "").alias("surrogate"))


def entities(texts: DataFrame) -> DataFrame:
    """``(text_key_, mentions_, at, entity, part, title)`` for rows of ``(text_key_, text)``, equal ones once.

    A part of a titled name is an entity wherever the text mentions it. It is
    given as the first titled name that has the part, and the part's place
    there; ``mentions_`` is the pattern that finds such parts, null without names.
    """
    found = texts.withColumn("entities_", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    parts = F.flatten(F.transform(F.filter("entities_", lambda e: e.rlike(f"^{TITLES}")), lambda e: F.transform(
        name_words(e), lambda w, i: F.struct(F.regexp_replace(w, "[ -]$", "").alias("word"), e.alias("entity"), i.alias("part")))))
    found = found.withColumn("parts_", F.filter(parts, lambda p: p["word"].rlike(f"^{NAME_PART}$")))
    found = found.withColumn("mentions_", F.when(F.size("parts_") > 0, F.concat(
        F.lit(r"|(?<![\p{L}\d])(?:"), F.array_join(F.array_distinct(F.col("parts_")["word"]), "|"), F.lit(r")(?![\p{L}\p{M}\d])"))))

    def place(e: Column) -> Column:
        title = F.regexp_extract(e, f"^{TITLES}", 0)
        at = F.array_position(F.col("parts_")["word"], e.substr(F.length(title) + 1, F.length(e))).cast("int")
        part = F.get("parts_", at - 1)
        return F.when(at > 0, F.struct(part["entity"].alias("entity"), part["part"].alias("part"), title.alias("title"))).otherwise(whole(e))

    def whole(e: Column) -> Column:
        return F.struct(e.alias("entity"), F.lit(None).cast("int").alias("part"), F.lit("").alias("title"))

    placed = F.when(F.col("mentions_").isNull(), F.transform("entities_", whole)).otherwise(
        F.transform(F.regexp_extract_all("text", F.concat(F.lit(ANY), "mentions_"), F.lit(0)), place))
    return (found.select("text_key_", "mentions_", placed.alias("placed_")).groupBy("text_key_")
            .agg(F.any_value("mentions_").alias("mentions_"), F.any_value("placed_").alias("placed_"))
            .select("text_key_", "mentions_", F.posexplode("placed_").alias("at", "placed_")).select("text_key_", "mentions_", "at", "placed_.*"))


def collisions(known: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original, or for themselves: ``(kind, surrogate, originals)``."""
    written = F.when(F.col("kind").isin("card", "phone", "ssn"), F.regexp_replace("surrogate", "[^0-9]", "")).otherwise(F.col("surrogate"))
    return (known.select("kind", "original", written.alias("surrogate")).distinct().groupBy("kind", "surrogate")
            .agg(F.count("*").alias("originals"), F.max(F.col("original") == F.col("surrogate")).alias("kept"))
            .where("originals > 1 or kept").drop("kept"))


def with_surrogates(docs: DataFrame, key: str | None = None, attempts: int = 4) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``, their number.

    People are known by a title. Where the same text mentions parts of their
    names again, with or without one, it gets the same surrogates for them.

    Whoever knows ``key`` can undo the replacement, so keep it secret. The same key gives the same
    surrogates again; without one, each call draws its own and forgets it.
    All surrogates are checked before they are used; should two entities share
    one, another key is derived from ``key``. Null and empty texts stay as they
    are with 0 entities. Columns called ``n_entities``, ``text_key_``, ``mentions_`` and
    ``new_entities_`` are replaced or dropped; others stay. Only texts with
    entities are shuffled, equal ones as often as they come.
    """
    key = key or secrets.token_hex(32)
    docs = docs.drop("n_entities", "new_entities_", "mentions_").withColumn("text_key_", F.when(F.col("text").rlike(ANY), F.sha2("text", 256)))
    found = stored(entities(docs.where("text_key_ is not null").select("text_key_", "text")), "entities")
    distinct = found.select("entity").distinct()
    for attempt in range(attempts):
        known = stored(surrogates(distinct, f"{key}\x1f{attempt}"), "surrogates")
        if collisions(known).isEmpty():
            break
    else:
        raise ValueError(f"surrogates collide under {attempts} keys")
    part = F.regexp_replace(F.get(name_words(F.col("entity"), F.col("surrogate")), F.col("part")), "[ -]$", "")
    new = F.when(F.col("part").isNull(), F.col("surrogate")).otherwise(F.concat("title", part))
    replaced = found.join(known.select("entity", "surrogate"), "entity").withColumn("surrogate", new).groupBy("text_key_").agg(
        F.any_value("mentions_").alias("mentions_"), F.sort_array(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("new_entities_"))
    text = F.array_join(F.zip_with(F.split("text", F.concat(F.lit(ANY), F.coalesce("mentions_", F.lit("")))), "new_entities_", lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")
    changed = docs.where("text_key_ is not null").join(replaced, "text_key_").withColumns({"text": text, "n_entities": F.size("new_entities_")})
    columns = [f"`{c}`" for c in docs.columns if c != "text_key_"] + ["n_entities"]
    return docs.where("text_key_ is null").withColumn("n_entities", F.lit(0)).select(*columns).unionByName(changed.select(*columns))
