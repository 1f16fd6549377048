"""Personal data replaced by keyed surrogates of the same kind and format, in SQL expressions only.

Found are e-mail addresses, phone, payment card and social security numbers, bank accounts (IBAN),
IP addresses, and names: those after a title, and common given names with a surname.  A surrogate depends on the secret key and the value alone, so
a value has one surrogate in every document, however it is spaced or bracketed:

- Numbers go through a keyed permutation of all numbers of their length, put back into the layout of
  the original.  Country codes, a card's first digit and whether its check digit holds are kept.
- Names keep title, gender and script.  Given name and surname each have their own surrogate, so a person
  keeps one surname in every spelling.  Gender follows the title, or the given name where a title has none.
  Given names come from a list (two or more are joined where one is taken), surnames are built of syllables.
  Where a text has such a name, its given name and surname are replaced alike all over the text, but not
  as part of a place ("White House").
- E-mail addresses get a new local part and a new host below ``example``.

Collisions are checked over the distinct values of the whole corpus, names part by part: where a surrogate
is itself a value found there, or two values share one, the later value moves on to its next surrogate.

Defined results: null texts stay null; texts without personal data stay as they are, byte for byte.
Repeated rows are treated alike; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.tables import table
from casepanel.session import materialize

MALE_TITLES = "Mr|Herr|Señor|Monsieur|Signor|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Signora|госпожа"
TITLES = rf"{MALE_TITLES}|{FEMALE_TITLES}|Dr|Doctor|Prof|Professor|Professeur|Docteur|доктор|профессор"
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl Daniel Emil Felix Gustav Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul",
    ("female", "latin"): "Anna Bella Clara Diana Emma Flora Greta Helena Ida Julia Karin Laura Maria Nora Olga Paula",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Юрий",
    ("female", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Софья Юлия",
}
#: Common given names, which are found without a title and tell the gender after a neutral one.
KNOWN_MALE = (
    "Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Eric Frank Frederick "
    "George Gary Hans Henry Jack Jacob James Jason Jean Jeffrey Joe John Jonathan Joseph José Joshua Juan Jürgen Kenneth Kevin "
    "Klaus Louis Luis Matthew Michael Michel Mike Nicholas Patrick Paul Peter Philippe Pierre Richard Robert Ronald Ryan "
    "Samuel Scott Stephen Steve Steven Thomas Timothy Walter William Wolfgang"
)
KNOWN_FEMALE = (
    "Alice Amanda Amy Angela Anna Anne Barbara Betty Brenda Carmen Carol Caroline Catherine Charlotte Christine Deborah "
    "Diane Donna Dorothy Elizabeth Emily Emma Hannah Heather Helen Ingrid Isabelle Jane Janet Jennifer Jessica Joan Julia Julie "
    "Karen Katherine Kathleen Laura Linda Lisa Louise Lucy Margaret María Maria Marie Martha Mary Michelle Monika Nancy Nicole "
    "Olivia Pamela Patricia Rachel Rebecca Ruth Sandra Sarah Sharon Sophie Stephanie Susan Ursula"
)
#: Capitalised words that follow a name without being part of it.
DAYS = (
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|January|February|March|July|September|October|November|December|"
    "Montag|Dienstag|Mittwoch|Donnerstag|Freitag|Samstag|Sonntag"
)
#: Words that make a place of the name before them.
PLACES = (
    "House|Street|Road|Avenue|Lane|Square|Park|Hall|Hill|Bridge|River|Lake|Island|City|County|University|College|School|Hospital|"
    "Airport|Station|Church|Museum"
)
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi fo ga ge gi go ka ke ki ko la le li lo ma me mi mo na ne ni no",
    "cyrillic": "ба бе би бо да де ди до фа фе фи фо га ге ги го ка ке ки ко ла ле ли ло ма ме ми мо на не ни но",
}

NAME_KINDS = ("male", "female", "surname")  # parts of names

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\d{3}-\d{3}-\d{4}(?!\d)"
SSN = r"\d{3}-\d{2}-\d{4}(?!\d)"
CARD = r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)"
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2}(?: ?\d{4}){1,5}(?: ?\d{1,4})?(?![A-Za-z0-9])"
#: A capital and more letters; further parts follow an apostrophe or a hyphen.
NAME_WORD = r"\p{Lu}(?=['’]?\p{L})[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+){0,3}"
INITIALS = r"(?:\p{Lu}\. ?){0,4}"
TITLE = rf"(?:(?:{TITLES})\.? ){{1,3}}"
NO_NAME = rf"(?!(?:{DAYS}|{PLACES})(?!\p{{L}}))"
#: A word with a capital is the cheap test before a long list of names.
KNOWN = rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}} \p{{Lu}})(?:{'|'.join((KNOWN_MALE + ' ' + KNOWN_FEMALE).split())}) "
NAME = rf"(?:{TITLE}{INITIALS}{NAME_WORD}(?: {NO_NAME}{INITIALS}{NAME_WORD})?|{KNOWN}{NO_NAME}{INITIALS}{NAME_WORD}(?! (?:{PLACES})(?!\p{{L}})))"
ENTITY = rf"(?<![\p{{L}}\p{{N}}@._%+-])(?:{EMAIL}|{IP}|{PHONE}|{SSN}|{CARD}|{IBAN}|{NAME})"
#: Every text with an entity has one of these; others skip the long pattern.
HINT = rf"@|\d[\d .-]{{5}}|(?:{TITLES})\.? \p{{Lu}}|(?<!\p{{L}}){KNOWN}"


def _number(*parts: Column | str | int) -> Column:
    """A keyed number below 2**56 from the SHA-256 of the parts."""
    text = F.concat_ws("|", *[(p if isinstance(p, Column) else F.lit(p)).cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")


def _permuted(left: Column, right: Column, n_left: Column, n_right: Column, *key: Column | str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs (left < n_left, right < n_right), by four mixing rounds."""
    start = F.struct(left.alias("a"), right.alias("b"), n_left.alias("m"), n_right.alias("n"))

    def turn(s: Column, i: Column) -> Column:
        mixed = F.pmod(s["a"] + _number(*key, i, s["b"]), s["m"])
        return F.struct(s["b"].alias("a"), mixed.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    out = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, turn)
    return out["a"], out["b"]


def _digits(digits: Column, *key: Column | str) -> Column:
    """Another digit string of the same length; no two strings share one."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = [F.pow(F.lit(10.0), n).cast("long") for n in (half, rest)]
    left = F.coalesce(F.left(digits, half).cast("long"), F.lit(0).cast("long"))
    a, b = _permuted(left, F.right(digits, rest).cast("long"), *size, *key)
    return F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), rest, "0"))


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order."""
    gaps = F.split(layout, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda g, d: F.concat(g, F.coalesce(d, F.lit("")))), "")


def _check_digit(body: Column) -> Column:
    """The digit that completes a card number."""
    ordered = F.split(F.reverse(body), "")
    doubled = F.transform(ordered, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(10 - total % 10, F.lit(10))


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, *key: Column | str) -> Column:
    digits = _only_digits(value)
    first, last = F.left(digits, F.lit(1)), F.right(digits, F.lit(1)).cast("int")
    body = F.substring(digits, F.lit(2), F.length(digits) - 2)
    new = _digits(body, *key)
    end = F.pmod(last - _check_digit(F.concat(first, body)) + _check_digit(F.concat(first, new)), F.lit(10))
    return _refill(value, F.concat(first, new, end.cast("string")))


def _address(value: Column, *key: Column | str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    size = F.lit(65536).cast("long")
    a, b = _permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, *key)
    return F.concat_ws(".", *[F.pmod(F.shiftright(x, s), F.lit(256)).cast("string") for x in (a, b) for s in (8, 0)])


def _email(value: Column, *key: Column | str) -> Column:
    value = F.lower(value)
    local = F.substring(F.sha2(F.concat_ws("|", *[F.lit(k) if isinstance(k, str) else k for k in key], value), 256), 1, 16)
    host = F.substring(F.sha2(F.concat_ws("|", F.lit(key[0]), F.substring_index(value, "@", -1)), 256), 1, 8)
    return F.concat(F.lit("u"), local, F.lit("@h"), host, F.lit(".example"))


def _title(name: Column) -> Column:
    return F.regexp_extract(name, rf"^{TITLE}", 0)


def _name_parts(name: Column) -> Column:
    """``(value, kind)`` of the given name or first initial, if any, and of the surname."""
    words = F.split(F.regexp_replace(F.regexp_replace(name, rf"^{TITLE}", ""), r"\.(?=\p{L})", ". "), " ")
    given, title = words[0], _title(name)
    known = [F.lower(given).isin(names.lower().split()) for names in (KNOWN_MALE, KNOWN_FEMALE)]
    male = F.when(title.rlike(rf"\b(?:{MALE_TITLES})\b"), True).when(title.rlike(rf"\b(?:{FEMALE_TITLES})\b"), False)
    male = F.coalesce(male, F.when(known[0], True).when(known[1], False), ~F.lower(given).rlike("[aая]$"))
    first = F.struct(given.alias("value"), F.when(male, "male").otherwise("female").alias("kind"))
    last = F.struct(F.element_at(words, -1).alias("value"), F.lit("surname").alias("kind"))
    return F.when(F.size(words) > 1, F.array(first, last)).otherwise(F.array(last))


def _name(value: Column, kind: Column, attempt: Column, *key: Column | str) -> Column:
    """The surrogate of a surname, or of a given name or initial by its gender."""
    plain = F.lower(value)

    def pick(choices: str, *number: Column) -> Column:
        items = F.array(*[F.lit(c) for c in choices.split()])
        return F.element_at(items, (F.pmod(_number(*key, plain, *number), F.lit(len(choices.split()))) + 1).cast("int"))

    def built(script: str) -> Column:
        family = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: pick(SYLLABLES[script], i)), "")
        initial, count = value.endswith("."), F.sequence(F.lit(0), F.least(attempt.cast("int"), F.lit(5)))
        male, female = GIVEN["male", script], GIVEN["female", script]
        drawn = F.transform(count, lambda i: F.when(kind == "male", pick(male, i)).otherwise(pick(female, i)))
        given = F.array_join(drawn, "-")
        return F.when(kind == "surname", F.initcap(family)).when(initial, F.concat(F.left(given, F.lit(1)), F.lit("."))).otherwise(given)

    return F.when(value.rlike(r"^\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))


def kind_of(value: Column) -> Column:
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    kinds = {"email": EMAIL, "ip": IP, "phone": PHONE, "ssn": SSN, "card": CARD, "iban": IBAN}
    found = F.lit("name")
    for kind, pattern in reversed(kinds.items()):
        found = F.when(whole(pattern), kind).otherwise(found)
    return found


def surrogate(value: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one found value, or part of a name, of a kind; each ``attempt`` gives another."""
    secret = (key, attempt.cast("string"))
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d|[A-Z]{2}\d{2})?(.*)$", 1)
    national = F.substring(value, F.length(country) + 1, F.length(value))
    numbers = F.concat(country, _refill(national, _digits(_only_digits(national), *secret)))
    return (
        F.when(kind == "email", _email(value, *secret))
        .when(kind == "ip", _address(value, *secret))
        .when(kind == "card", _card(value, *secret))
        .when(kind.isin(*NAME_KINDS), _name(value, kind, attempt, *secret))
        .otherwise(numbers)
    )


def _same(value: Column, kind: Column) -> Column:
    """What two spellings of one value have in common."""
    plain = F.when(kind.isin("email", *NAME_KINDS), F.lower(value)).when(kind == "ip", value)
    return F.concat_ws(":", kind, plain.otherwise(F.regexp_replace(value, "[^0-9A-Z]", "")))


def resolve_collisions(values: DataFrame, replace: Callable[[Column, Column, Column], Column]) -> DataFrame | None:
    """``(value, kind, attempt)`` for the values whose first surrogate will not do; None if there are none.

    ``values`` has ``(value, kind, same)``; ``replace(value, kind, attempt)`` gives surrogates.  One is refused if it is itself among the values,
    or if a value earlier in the alphabet, or settled before, has it.
    """
    taken = values.select(F.col("same").alias("taken")).distinct()
    open_ = values.select("value", "kind", "same")
    late, attempt = None, 0
    while True:
        tried = open_.withColumn("new", _same(replace(F.col("value"), F.col("kind"), F.lit(attempt)), F.col("kind")))
        owners = tried.groupBy("new").agg(F.min("same").alias("owner")).join(taken, F.col("new") == F.col("taken"), "left_anti")
        judged = tried.join(owners, "new", "left").withColumn("good", F.coalesce(F.col("owner") == F.col("same"), F.lit(False)))
        judged = materialize(judged.select("value", "kind", "same", "new", "good"))
        good, open_ = judged.where("good"), judged.where("NOT good").select("value", "kind", "same")
        if attempt:
            settled = good.select("value", "kind", F.lit(attempt).alias("attempt"))
            late = settled if late is None else late.union(settled)
        if open_.isEmpty():
            return late
        taken = taken.union(good.select("new").distinct())
        attempt += 1


def _found(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))


def _parts(value: Column) -> Column:
    """``(value, kind)`` of what is replaced by itself: a found value, or the parts of a name."""
    kind = kind_of(value)
    return F.when(kind == "name", _name_parts(value)).otherwise(F.array(F.struct(value.alias("value"), kind.alias("kind"))))


def _renamed(gap: Column, parts: Column) -> Column:
    """``gap`` with the whole words among ``parts`` replaced, in one pass."""
    words = F.array_join(F.transform(parts, lambda part: part["old"]), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}])(?:"), words, F.lit(rf")(?![\p{{L}}\p{{M}}\p{{N}}]| (?:{PLACES})(?!\p{{L}}))"))

    def new(word: Column) -> Column:
        return F.get(F.filter(parts, lambda part: part["old"] == word), F.lit(0))["new"]

    found = F.transform(F.regexp_extract_all(gap, pattern, F.lit(0)), new)
    return F.array_join(F.zip_with(F.split(gap, pattern, -1), found, lambda g, w: F.concat(g, F.coalesce(w, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``docs`` with every found value in ``text`` replaced; ``count`` names a column for their number.

    Further mentions of a found name without its title are replaced too, but not counted.
    """
    values = docs.select(F.explode(F.array_distinct(_found(F.col("text")))).alias("value")).distinct()
    values = values.select(F.explode(_parts(F.col("value"))).alias("part")).select("part.*").distinct()
    values = materialize(values.withColumn("same", _same(F.col("value"), F.col("kind"))))
    whole = values.where("NOT value LIKE '%.' OR kind NOT IN ('male', 'female')")  # initials may be shared
    late = resolve_collisions(whole, lambda value, kind, attempt: surrogate(value, kind, key, attempt))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("found", _found(F.col("row.text")))
    rows = rows.withColumn("parts", F.transform("found", _parts))
    if late is None:
        attempts = None
    else:
        # Only the texts with such a value are joined; the key is the text itself, so repeated rows are safe.
        parts = rows.select(F.sha2("row.text", 256).alias("digest"), F.explode(F.array_distinct(F.flatten("parts"))).alias("part"))
        known = parts.select("digest", "part.*").distinct().join(late, ["value", "kind"]).groupBy("digest")
        entry = F.struct(F.concat_ws(":", "kind", "value"), "attempt")
        known = known.agg(F.map_from_entries(F.collect_list(entry)).alias("attempts"))
        rows = rows.withColumn("digest", F.sha2("row.text", 256)).join(known, "digest", "left")
        attempts = F.col("attempts")

    def new(part: Column) -> Column:
        turn = F.lit(0) if attempts is None else F.coalesce(attempts[F.concat_ws(":", part["kind"], part["value"])], F.lit(0))
        made = surrogate(part["value"], part["kind"], key, turn)
        return F.struct(part["value"].alias("old"), part["kind"].alias("kind"), made.alias("new"))

    gaps = F.split(F.col("row.text"), ENTITY, -1)
    rows = rows.withColumn("made", F.transform("parts", lambda parts: F.transform(parts, new)))
    names = F.filter(F.flatten("made"), lambda part: part["kind"].isin(*NAME_KINDS) & ~part["old"].endswith("."))
    rows = rows.withColumn("names", F.array_distinct(names))

    def whole_value(value: Column, parts: Column) -> Column:
        made = F.array_join(F.transform(parts, lambda part: part["new"]), " ")
        return F.when(parts[0]["kind"].isin(*NAME_KINDS), F.concat(_title(value), made)).otherwise(made)

    gaps = F.when(F.size("names") > 0, F.transform(gaps, lambda gap: _renamed(gap, F.col("names")))).otherwise(gaps)
    filled = F.zip_with(gaps, F.zip_with("found", "made", whole_value), lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.when(F.size("found") > 0, F.array_join(filled, "")).otherwise(F.col("row.text"))
    columns = [changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    if count:
        columns.append(F.greatest(F.size("found"), F.lit(0)).cast("long").alias(count))
    return rows.select(*columns)


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key, count="n_replaced")
