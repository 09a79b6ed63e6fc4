"""Replaces personal data by keyed surrogates of the same kind and format.

One expression finds all entities but persons. A person is introduced by a
title; from then on each word of the name counts as one wherever the text has
it, before or after, so that later mentions without a title get the same new
name. Each entity gets a surrogate from a digest of a
key, the entity and a try number: digits stand for digits, vowels for vowels,
consonants for consonants of the same script and case, and a given name for
one of the same gender. An entity gets the same surrogate everywhere. The
distinct entities are checked for collisions: where two would share a
surrogate, or one would get another's real value, the later one by name tries
again, each time with one more letter or digit, so that there are always more
surrogates than entities.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.stored import stored

#: Titles that name a person, by gender (n: any), as they stand before a name.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Señora", "Sra", "Dra", "Madame", "Mme", "Госпожа"),
          "m": ("Mr", "Sir", "Lord", "Herr", "Señor", "Monsieur", "Господин"),
          "n": ("Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор")}
#: Given names by gender and script, to choose surrogates from.
GIVEN = {("f", "latin"): ("Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Marta", "Nora", "Paula", "Sara"),
         ("m", "latin"): ("Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Simon"),
         ("n", "latin"): ("Alex", "Andrea", "Chris", "Dominique", "Kim", "Noel", "Robin", "Sam", "Sascha", "Toni"),
         ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
         ("m", "cyrillic"): ("Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"),
         ("n", "cyrillic"): ("Валя", "Женя", "Саша", "Слава")}
#: Tries that choose given names from these; later ones make names up.
CHOSEN = 4
#: Characters that stand for each other.
ALIKE = ("აეიოუ", "ბგდვზთკლმნპჟრსტფქღყშჩცძწჭხჯჰ", "աեէըիոօ", "բգդզթժլխծկհձղճմյնշչպջռսվտրցփք", "ԱԵԷԸԻՈՕ", "ԲԳԴԶԹԺԼԽԾԿՀՁՂՃՄՅՆՇՉՊՋՌՍՎՏՐՑՓՔ",
         "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
         "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
         "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
#: (expression, characters) for all other letters and digits, the first that fits counts.
OTHERS = ((r"[\p{IsCyrillic}&&\p{Lu}]", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"), (r"\p{IsCyrillic}", "бвгджзклмнпрстфхцчшщ"),
          (r"\p{Lu}", "BCDFGHJKLMNPQRSTVWXYZ"), (r"\p{L}", "bcdfghjklmnpqrstvwxyz"), (r"\p{N}", "0123456789"))

#: One word of a name, without a possessive s.
WORD = r"(?<!\p{L})\p{Lu}(?:['’]\p{L})?\p{L}+"
_TITLE = rf"(?:{'|'.join(t for ts in TITLES.values() for t in ts)})(?!\p{{L}})"
_NAME = rf"(?!{_TITLE}){WORD}(?:-{WORD})*"
#: A person as introduced: titles and up to three names.
PERSON = rf"(?<!\p{{L}})(?:{_TITLE}\.? )+{_NAME}(?: {_NAME}){{0,2}}"
#: Names that follow each other.
RUN = rf"{WORD}(?:[ -]{WORD})*"
#: (kind, expression), the first that fits at a place counts.
KINDS = (
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    ("key", r"\b(?:AKIA[0-9A-Z]{16}|[0-9a-f]{40}|[0-9A-F]{40})\b"),
    ("address", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("phone", r"(?<![\d+(.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-]|\.\d)|(?<![\d+])\+?\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"),
    ("number", r"(?<![\d.])\d{4}(?:[ -]?\d{4}){3}(?!\d)|\b\d{3}-\d{2}-\d{4}\b"),
)
ANY = "|".join(f"(?:{pattern})" for _, pattern in KINDS)
#: Kinds told apart by their digits and capitals alone, however they are spaced.
SPACED = ("phone", "number", "iban")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _kind(found: Column) -> Column:
    return reduce(lambda rest, k: F.when(found.rlike(f"^(?:{k[1]})$"), k[0]).otherwise(rest), reversed(KINDS), F.lit("number"))


def _entity(found: Column) -> Column:
    """What a found text names: its kind, and its value without regard to case or separators."""
    return _let(_kind(found), lambda kind: F.struct(
        kind.alias("kind"),
        F.when(kind.isin(*SPACED), F.regexp_replace(found, "[^0-9A-Z]", "")).otherwise(F.lower(found)).alias("value")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _names(text: Column) -> Column:
    """The words of all persons' names that a text introduces: "name" for surnames, "name f", "name m" or "name n" for given ones."""
    def entities(person: Column) -> Column:
        titled = lambda gender: person.rlike(rf"(?<!\p{{L}})(?:{'|'.join(TITLES[gender])})\.? ")
        given = F.when(titled("f"), "name f").when(titled("m"), "name m").otherwise("name n")
        names = F.regexp_replace(person, rf"(?<!\p{{L}}){_TITLE}\.? ", "")
        last = F.substring_index(names, " ", -1)
        first = F.substring(names, F.lit(1), F.length(names) - F.length(last))
        named = lambda part, kind: F.transform(_words(part), lambda w: F.struct(kind.alias("kind"), F.initcap(w).alias("value")))
        return F.concat(named(last, F.lit("name")), named(first, given))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), entities))))


def _drawn(digest: Column, at: Column, size: int) -> Column:
    """A number under ``size`` for the character at a place."""
    return F.pmod(F.conv(F.substring(digest, at * 3 % 120 + 1, F.lit(4)), 16, 10).cast("int") + at, F.lit(size)).cast("int")


def _like(text: Column, digest: Column) -> Column:
    """A text of the same form: each letter and digit is drawn from those alike, or of the same case; others stay."""
    def one(c: Column, i: Column) -> Column:
        def drawn(chars: str) -> Column:
            return F.substring(F.lit(chars), _drawn(digest, i, len(chars)) + 1, F.lit(1))

        other = reduce(lambda rest, o: F.when(c.rlike(o[0]), drawn(o[1])).otherwise(rest), reversed(OTHERS), c)
        return reduce(lambda rest, chars: F.when(F.instr(F.lit(chars), c) > 0, drawn(chars)).otherwise(rest), ALIKE, other)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _digest(*parts: Column) -> Column:
    seed = F.concat_ws("|", *parts)
    return F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|")), 256))


def _name(entity: Column, key: Column, attempt: Column) -> Column:
    """The word that stands for one of a name: a given name of the same gender and script, or one of the same form."""
    kind, value = entity["kind"], entity["value"]
    letter = F.coalesce(F.nullif(F.regexp_extract(value, r"\p{Ll}", 0), F.lit("")), F.lit("n"))

    def made(digest: Column) -> Column:
        new = _like(F.concat(value, F.repeat(letter, F.when(kind == "name", attempt).otherwise(F.greatest(attempt - CHOSEN, F.lit(0))))), digest)
        for (gender, script), names in GIVEN.items():
            fits = (kind == f"name {gender}") & value.rlike(rf"^\p{{Is{script.capitalize()}}}") & (attempt < CHOSEN)
            new = F.when(fits, F.get(F.array(*map(F.lit, names)), _drawn(digest, F.lit(0), len(names)))).otherwise(new)
        return new

    return _let(_digest(key, kind, value, attempt.cast("string")), made)


def _surrogate(entity: Column, key: Column, attempt: Column) -> Column:
    """The value that stands for an entity's on a certain try, longer by a letter or digit for each try before."""
    kind, value = entity["kind"], entity["value"]
    more = F.repeat(F.lit("0"), attempt)

    def made(digest: Column) -> Column:
        octets = F.concat_ws(".", *((_drawn(digest, F.lit(i * 2), 254) + 1).cast("string") for i in range(4)))
        host = F.concat(F.lit("@mail"), F.regexp_extract(value, r"@\D*(\d*)", 1), F.lit(".example.org"))
        access = F.when(value.startswith("akia"), F.concat(F.lit("akia"), _like(F.substring(value, 5, 16), digest))).otherwise(F.substring(digest, 1, 40))
        return (F.when(kind == "email", F.concat(_like(F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("n"), attempt)), digest), host)).when(kind == "key", access)
                .when(kind == "address", octets)
                .when(kind == "iban", F.concat(F.substring(value, 1, 2), _like(F.concat(F.substring(value, F.lit(3), F.length(value)), more), digest)))
                .when(kind == "phone", F.concat(F.substring(value, 1, 1), _like(F.concat(F.substring(value, F.lit(2), F.length(value)), more), digest)))
                .otherwise(_like(F.concat(value, more), digest)))

    return _let(_digest(key, kind, value, attempt.cast("string")), made)


def _written(new: Column, kind: Column, found: Column) -> Column:
    """A surrogate written as the entity was: in capitals, or with its separators between the digits, further digits last."""
    spaced = F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.between("0", "9") | c.between("A", "Z"), F.struct(F.concat(s["out"], F.substring(new, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: F.concat(s["out"], F.substring(new, s["next"], F.length(new))))
    return F.when(kind.isin(*SPACED), spaced).otherwise(_cased(new, found))


def _cased(new: Column, found: Column) -> Column:
    return F.when((found == F.upper(found)) & (found != F.lower(found)), F.upper(new)).otherwise(new)


def _joined(between: Column, new: Column) -> Column:
    """Pieces of text with a new value after each but the last."""
    return F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _renamed(text: Column, names: Column) -> Column:
    """A text with every word that is in ``names`` (value, new) replaced."""
    new = lambda word: F.get(names["new"], (F.array_position(names["value"], F.initcap(word)) - 1).cast("int"))
    return _joined(F.split(text, WORD, -1), F.transform(_words(text), lambda word: F.coalesce(_cased(new(word), word), word)))


def _retried(entities: DataFrame, key: Column) -> DataFrame | None:
    """The entities that need another try than the first for a surrogate of their own, and which; None if there are none."""
    tries = entities.withColumn("attempt", F.lit(0))
    while True:
        made = stored(tries.withColumn("new", F.when(F.col("entity.kind").startswith("name"), _name(F.col("entity"), key, F.col("attempt")))
                                       .otherwise(_surrogate(F.col("entity"), key, F.col("attempt")))), "surrogates")
        shared = made.groupBy("entity.kind", "new").agg(F.min(F.struct("attempt", "entity")).alias("first"), F.count("*").alias("times")).where("times > 1")
        later = made.join(shared, (F.col("entity.kind") == F.col("kind")) & (made["new"] == shared["new"])).where(F.struct("attempt", "entity") != F.col("first")).select("entity")
        real = made.join(entities.select(F.col("entity").alias("other")), F.struct(F.col("entity.kind").alias("kind"), F.col("new").alias("value")) == F.col("other")).select("entity")
        again = stored(later.unionByName(real).distinct().withColumn("again", F.lit(1)), "collisions")
        if again.isEmpty():
            changed = made.where("attempt > 0").select("entity", "attempt")
            return None if changed.isEmpty() else changed
        tries = made.join(again, "entity", "left").select("entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` (doc_id, text) with all entities in text replaced, and n_replaced, how many there were.

    Entities are mail addresses, access keys, network addresses, phone
    numbers, bank accounts (IBAN), card and identity numbers, and persons whom
    the text names with a title at least once. All words of their names are
    replaced in the whole text, also where they mean something else; names in
    a row count as one replacement. Whoever has the ``key`` can test guesses, so
    keep it secret. The same ``key`` gives the same surrogates, but where a corpus brings other
    collisions. A null text stays null. Columns stay as they are otherwise; one
    named n_replaced is replaced.
    """
    secret = F.lit(key)
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    listed = documents.select("doc_id", F.xxhash64("text").alias("hash"), found.alias("found"), _names(F.col("text")).alias("names"))
    listed = listed.where("size(found) > 0 or size(names) > 0")
    listed = stored(listed.select("doc_id", "hash", F.array_distinct(F.concat(F.transform("found", _entity), "names")).alias("entities")), "entities")
    named = stored(listed.select(F.explode("entities").alias("entity")).distinct(), "distinct-entities")
    retried = _retried(named, secret)
    columns = [c for c in documents.columns if c != "n_replaced"]
    rows = documents.select(*columns)
    attempt = lambda entity: F.lit(0)
    if retried is not None:
        some = listed.select("doc_id", "hash", F.explode("entities").alias("entity")).distinct().join(retried, "entity")
        some = some.groupBy("doc_id", "hash").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("tries of row"))
        some = some.withColumnsRenamed({"doc_id": "id of row", "hash": "hash of row"})
        rows = rows.join(some, F.col("doc_id").eqNullSafe(F.col("id of row")) & (F.xxhash64("text") == F.col("hash of row")), "left")
        attempt = lambda entity: F.coalesce(F.try_element_at("tries of row", entity), F.lit(0))
    new = F.transform(found, lambda x: _let(_entity(x), lambda e: _written(_surrogate(e, secret, attempt(e)), e["kind"], x)))
    rows = rows.withColumn("names of row", F.transform(_names(F.col("text")), lambda e: F.struct(e["value"].alias("value"), _name(e, secret, attempt(e)).alias("new"))))
    names, between = F.col("names of row"), F.split("text", ANY, -1)
    named = F.size(names) > 0
    runs = F.flatten(F.transform(between, lambda piece: F.regexp_extract_all(piece, F.lit(RUN), F.lit(0))))
    mentions = F.when(named, F.size(F.filter(runs, lambda run: F.arrays_overlap(F.transform(_words(run), F.initcap), names["value"])))).otherwise(0)
    pieces = F.when(named, F.transform(between, lambda piece: _renamed(piece, names))).otherwise(between)
    text = F.when((F.size(found) > 0) | named, _joined(pieces, new)).otherwise(F.col("text"))
    return rows.withColumns({"n_replaced": F.greatest(F.size(found), F.lit(0)) + mentions, "text": text}).select(*columns, "n_replaced")
