"""Replacing private data by surrogates.

Detected entities (mail and network addresses, phone, card and account numbers,
secrets, names of people) get replacements of the same kind: letters stay
letters of their script, vowels stay vowels, digits digits, and a given name is
followed by one of the same gender. Replacements come from permutations that a
secret key picks, so an entity has the same surrogate wherever it stands, and
different entities of one form can't meet. A check over the whole corpus finds
what could still clash, such as a surrogate that is someone's real address, and
draws again for those.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyline.llm.exact_duplicates import located
from tidyline.llm.storage import read_table, stored

KEY_CONF = "spark.tidyline.surrogates.secret"  # session setting that holds the key; Spark keeps it out of its logs
SECRET_BLOCK = 200  # characters of a secret that are permuted at once

# Letters that may stand for each other: vowels and consonants of each script, and digits.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñ", "аеиоуыэюя",
           "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_class_of = {letter: letters for letters in CLASSES for letter in letters}

# Given names by gender and script.
GIVEN_NAMES = (
    ("Anna", "Maria", "Laura", "Julia", "Emma", "Sophie", "Clara", "Helen", "Susan", "Linda", "Karen", "Mary",
     "Elena", "Lucia", "Carmen", "Marie", "Claire", "Camille", "Petra", "Sabine", "Ingrid", "Alice", "Sarah", "Emily"),
    ("John", "James", "Robert", "Michael", "David", "Thomas", "Peter", "Paul", "Daniel", "Martin", "Carlos", "Juan",
     "Pedro", "Diego", "Pierre", "Jacques", "Michel", "Klaus", "Hans", "Stefan", "George", "Henry", "Edward", "Simon"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"),
    ("Иван", "Сергей", "Алексей", "Дмитрий", "Андрей", "Николай", "Михаил", "Павел"),
)
_names_with = {name: names for names in GIVEN_NAMES for name in names}
# Further given names by which people are found; their surrogates keep the form alone.
MORE_GIVEN_NAMES = frozenset("""
    Aaron Abdul Adam Adele Adrian Agnes Ahmed Aisha Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandra
    Alexandre Alexis Alfonso Alfred Ali Alicia Alina Amanda Amelia Amir Amy Ana Anastasia Andrea Andreas Andrei Andrew
    Andrés Angela Anita Ann Anne Annette Anthony Antoine Anton Antonio Arjun Arthur Astrid Barbara Beatriz Ben Benjamin
    Bernard Bernd Bianca Björn Bogdan Boris Brandon Brenda Brian Bruno Carl Carla Carlo Carol Caroline Catherine Cecilia
    Charles Charlotte Chiara Chloe Christian Christina Christine Christoph Christopher Claudia Claus Cristina Cynthia
    Dana Daniela Danielle Deborah Denis Dennis Diana Dieter Dietmar Dmitri Dominik Donald Donna Dorothy Douglas Eduardo
    Ekaterina Eleanor Elisa Elizabeth Ella Ellen Enrique Eric Erik Esther Eugene Eva Evelyn Fabian Fatima Felipe Felix
    Fernando Florian Frances Francesca Francesco Francisco Frank Franz François Françoise Frederick Friedrich Gabriel
    Gabriela Gary Georg Gerald Gerhard Giovanni Giulia Giuseppe Gloria Gonzalo Greg Gregory Guillermo Gustavo Hannah
    Harold Harry Hassan Heather Heidi Heinrich Heinz Helena Helga Herbert Hiroshi Hugo Ibrahim Igor Ines Irene Irina
    Isabel Isabella Ivan Jack Jacob Jakob Jan Jane Janet Jason Javier Jean Jeffrey Jennifer Jens Jeremy Jessica Joan
    Joanna Johann Johannes Jonas Jonathan Jorge Josef Joseph Joshua José Joyce Juana Judith Julian Julie Julien Justin
    Jürgen Karin Karl Katarina Katharina Katherine Kathleen Kenji Kenneth Kevin Kimberly Kristina Kurt Larry Lars Laurent
    Lena Leon Leonardo Liam Lisa Lorenzo Louis Louise Luca Lucas Luis Luisa Lukas Magdalena Manuel Marco Marcus Margaret
    Margarita Maria María Mariana Marina Mario Marta Martha Martina Mateo Matteo Matthew Matthias Maurice Max Mehmet
    Melissa Mercedes Mia Michelle Miguel Mikhail Milan Mohamed Mohammed Monica Monika Muhammad Nadia Nancy Natalia Natalie
    Nathalie Nathan Nicholas Nicolas Nicole Nikolai Nina Noah Nora Olaf Oleg Olga Oliver Olivia Omar Oscar Pablo Pamela
    Patricia Patrick Paula Philip Philippe Pilar Priya Rachel Rafael Rahul Ralf Ralph Ramón Raymond Rebecca Renate Ricardo
    Richard Roberto Roger Roland Ronald Rosa Rosario Ruth Ryan Samantha Samuel Sandra Santiago Scott Sebastian Sergei
    Sergio Sharon Shirley Silvia Sofia Sonia Stephanie Stephen Steven Svetlana Sven Sylvie Tatiana Teresa Theodore Theresa
    Thierry Timothy Tobias Tomás Ulrich Ursula Valentina Valeria Vera Veronica Victor Victoria Vincent Virginia Vladimir
    Walter Werner William Wolfgang Yasmin Yuki Yusuf Yves Zoltan Zoe
    Александр Александра Алина Анастасия Антон Борис Валентина Вера Виктор Виктория Виталий Владимир Галина Георгий Дарья
    Денис Евгений Евгения Екатерина Игорь Кирилл Константин Ксения Людмила Максим Марина Надежда Олег Роман Юлия Юрий
""".split())
# Words after which a name stands, whatever name it is.
CUES = ("name is ", "Name: ", "name: ", "egards, ", "egards,\n", "incerely, ", "incerely,\n", "From: ", "igned by ",
        "Name ist ", "heiße ", "m'appelle ", "me llamo ", "Me llamo ", "меня зовут ", "Меня зовут ")
TITLES = frozenset("Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split())

# Every entity holds a sign or a digit or begins at a word listed here, so texts are looked at closely only there.
_sign = re.compile("[0-9@=:]")
_listed = ahocorasick.Automaton()
for _name in {*TITLES, *_names_with, *MORE_GIVEN_NAMES, *CUES}:
    _listed.add_word(_name, len(_name))
_listed.make_automaton()
_number = re.compile(r"""
    (?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w.]*\d)
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}
        | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4})(?!\w)
  | (?P<ssn>\d{3}-\d{2}-\d{4})(?!\w)
  | (?P<card>\d(?:[ -]?\d){12,18})(?!\w)
  | (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
""", re.VERBOSE)
_before_number = re.compile(r"(?:\A|[^\w.])([+(]|[A-Z]{2})?\Z")
_secret_name = re.compile(r"(?:token|key|secret|(passw(?:or)?d|passwort|passphrase|pwd))\w{0,20}[\"']?\s?\Z",
                          re.IGNORECASE)
_secret = re.compile(r"\s?[\"']?([\w+/.~-]*[\w+/~-])")
# A password holds any signs: up to the closing quote, or to white space without the stops before it.
_password = re.compile(r"\s?(?:\"(?P<a>[^\"\n]+)\"|'(?P<b>[^'\n]+)'|[\"']?(?P<c>[^\s\"'<>]*[^\s\"'<>.,;:!?)]))")
_capital = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][\w'’-]{1,40}"
_further = (r"[ ](?:(?:de|del|della|la|las|los|da|do|dos|di|du|van|von|der|den|ter|bin|ibn|al|el|y|e)[ ]){0,3}"
            rf"(?:{_capital}|[A-ZА-Я]\.(?=[ ]))")
_word = re.compile(_capital)
_person = re.compile(rf"{_capital}(?:{_further}){{1,5}}")
_titled = re.compile(rf"\.?[ ]({_capital}(?:{_further}){{0,5}})")
_cue = re.compile("|".join(CUES))
_before_at, _after_at = re.compile(r"[\w.%+-]{1,64}\Z"), re.compile(r"(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}")


def _entity_at(text: str, at: int) -> tuple[int, int, str] | None:
    """The entity that the anchor at this place belongs to."""
    sign = text[at]
    before = text[max(0, at - 64):at]
    if sign == "@":
        local, domain = _before_at.search(before), _after_at.match(text, at + 1)
        return (at - len(local[0]), domain.end(), "email") if local and domain else None
    if sign in "=:":
        return _secret_after(text, at + 1, named[1] is not None) if (named := _secret_name.search(before)) else None
    if sign.isdigit():
        start = _before_number.search(before)
        found = start and _number.match(text, at - len(start[1] or ""))
        if not found or found.lastgroup == "ip" and any(int(part) > 255 for part in found[0].split(".")):
            return None
        return found.start(), found.end(), found.lastgroup
    if cue := _cue.match(text, at):
        name = _person.match(text, cue.end())
        return (name.start(), name.end(), "person") if name and not _titled_at(text, name.start()) else None
    if before[-1:].isalnum() or not (word := _word.match(text, at)):
        return None
    if name := _titled_at(text, at):
        return name.start(1), name.end(1), "person"
    known = word[0] in _names_with or word[0] in MORE_GIVEN_NAMES or word[0].partition("-")[0] in MORE_GIVEN_NAMES
    name = _person.match(text, at) if known else None
    return (at, name.end(), "person") if name else None


def _titled_at(text: str, at: int) -> re.Match | None:
    """The name after the title that stands here."""
    word = _word.match(text, at)
    return _titled.match(text, word.end()) if word and word[0] in TITLES else None


def _secret_after(text: str, at: int, password: bool) -> tuple[int, int, str] | None:
    """The whole secret that begins here; other than a password, a short one needs both letters and digits."""
    value = (_password if password else _secret).match(text, at)
    if not value:
        return None
    start, end = value.span(value.lastgroup or 1)
    letters, digits = (any(map(test, text[start:end])) for test in (str.isalpha, str.isdigit))
    found = letters or digits if password else end - start >= 16 or end - start >= 8 and letters and digits
    return (start, end, "secret") if found else None


def detect(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities in a text, in order and apart from each other."""
    found: list[tuple[int, int, str]] = []
    anchors = {anchor.start() for anchor in _sign.finditer(text)}
    anchors.update(end - length + 1 for end, length in _listed.iter(text))
    for at in sorted(anchors):
        if found and at < found[-1][1] or at and text[at].isdigit() and text[at - 1].isdigit():
            continue
        if entity := _entity_at(text, at):
            while found and found[-1][1] > entity[0]:
                found.pop()
            found.append(entity)
    return found


def identity(kind: str, mention: str) -> str:
    """What all mentions of an entity share: letters in lower case, and no separators in numbers."""
    if kind in ("phone", "ssn", "card", "iban"):
        return re.sub(r"\W", "", mention).lower()
    return mention if kind == "secret" else mention.lower()


def _permute(number: int, size: int, key: str) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it lands inside."""
    half = max((size - 1).bit_length() + 1 >> 1, 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(8):
            digest = hashlib.blake2b(f"{turn} {right}".encode(), key=key.encode()[:64], digest_size=32).digest()
            left, right = right, left ^ int.from_bytes(digest * (half // 256 + 1)) & mask
        number = left << half | right
        if number < size:
            return number


def _same_form(text: str, key: str) -> str:
    """Replace letters and digits by others of their class, one to one among texts of this form."""
    classes = [_class_of.get(letter.lower(), letter) for letter in text]
    number, size = 0, 1
    for letter, letters in zip(text, classes):
        number = number * len(letters) + (letters.index(letter.lower()) if len(letters) > 1 else 0)
        size *= len(letters)
    number = _permute(number, size, hashlib.sha256(f"{key} {len(text)} {size}".encode()).hexdigest())
    made = []
    for letter, letters in zip(reversed(text), reversed(classes)):
        number, place = divmod(number, len(letters))
        made.append(letters[place].upper() if letter.isupper() else letters[place] if len(letters) > 1 else letter)
    return "".join(reversed(made))


def _same_secret_form(text: str, key: str) -> str:
    """Hexadecimal secrets stay hexadecimal. Each block's order depends on those before it, so no two secrets meet."""
    hexadecimal, made, before = re.fullmatch("[0-9a-f]+", text), [], hashlib.sha256()
    for at in range(0, len(text), SECRET_BLOCK):
        block, own = text[at:at + SECRET_BLOCK], f"{key} {before.hexdigest()}" if at else key
        made.append(f"{_permute(int(block, 16), 16 ** len(block), f'{len(block)} {own}'):0{len(block)}x}"
                    if hexadecimal else _same_form(block, own))
        before.update(block.encode())
    return "".join(made)


def _luhn(digits: str) -> int:
    """The check digit that ``digits`` ask for."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _given_name(name: str, key: str) -> str | None:
    """The next name of the same gender and script in an order that the key picks."""
    names = _names_with.get(name.title())
    if not names:
        return None
    order = sorted(names, key=lambda x: hashlib.sha256(f"{key} {x}".encode()).digest())
    return order[(order.index(name.title()) + 1) % len(order)].lower()


@lru_cache(100_000)
def surrogate(kind: str, entity: str, key: str, attempt: int = 0) -> str:
    """The replacement for an entity as ``identity`` gives it."""
    key = hashlib.sha256(f"{key} {kind} {attempt}".encode()).hexdigest()
    # Short forms can run out of free surrogates; later attempts are longer.
    more = "".join("abcdefghij"[int(digit)] for digit in str(attempt)) if attempt > 2 else ""
    if kind == "email":
        local, _, domain = entity.rpartition("@")
        # The reserved ending makes sure that no mail reaches anyone.
        return f"{_same_form(f'{local}@{domain.rpartition(".")[0]}', key)}.example"
    if kind == "ip":
        number = _permute(int.from_bytes(bytes(map(int, entity.split(".")))), 1 << 32, key)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "card":
        body = _same_form(entity[:-1], key)
        return body + str((_luhn(body) + int(entity[-1]) - _luhn(entity[:-1])) % 10)
    if kind == "phone" and len(entity) > 10:
        return entity[:-10] + _same_form(entity[-10:], key)
    if kind == "iban":
        return entity[:2] + _same_form(entity[2:], key)
    if kind == "person":
        return " ".join(_given_name(part, key) or _same_form(part, key) for part in entity.split(" ")) + more
    return _same_secret_form(entity, key) + more if kind == "secret" else _same_form(entity, key)


def render(made: str, kind: str, mention: str) -> str:
    """Write a surrogate the way the mention is written: separators, and capitals."""
    if kind in ("phone", "ssn", "card", "iban"):
        letters = iter(made)
        made = "".join(next(letters) if x.isalnum() else x for x in mention)
    if kind == "person" and not mention.isupper():
        return " ".join(part[:1].upper() + part[1:] if old[:1].isupper() else part
                        for part, old in zip(made.split(" "), mention.split(" ")))
    return made.upper() if mention.isupper() else made


def entities(docs: DataFrame) -> DataFrame:
    """(kind, entity) of every entity in the texts, once each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, identity(kind, text[start:end])) for text in map(str, batch.column(0).drop_null())
                     for start, end, kind in detect(text)}
            yield pa.record_batch({"kind": pa.array([k for k, _ in found], pa.string()),
                                   "entity": pa.array([e for _, e in found], pa.string())})

    return docs.select("text").mapInArrow(find, "kind string, entity string").distinct()


def with_surrogate(found: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to (kind, entity, attempt)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(kind, entity, key, attempt) for kind, entity, attempt in zip(
                *(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())],
                                             names=["kind", "entity", "attempt", "surrogate"])

    return found.select("kind", "entity", "attempt").mapInArrow(
        make, "kind string, entity string, attempt int, surrogate string")


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate won't do, with the attempt that does.

    A surrogate won't do if it is a real entity of the corpus or another entity
    has it already. Those are drawn again until all surrogates differ.
    """
    found = stored(found, "entities")
    current = stored(with_surrogate(found.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        real = found.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        turn = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "entity"))
        checked = current.join(real, ["kind", "surrogate"], "left").withColumn("clash", (turn > 1) | F.col(
            "real").isNotNull())
        if checked.where("clash").isEmpty():
            return current.where("attempt > 0").select("kind", "entity", "attempt")
        current = stored(with_surrogate(checked.withColumn(
            "attempt", F.col("attempt") + F.col("clash").cast("int")), key), "surrogates")


def replace(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, replaced): texts with surrogates, and where these stand: kind, start and length.

    Whoever knows ``key`` can compute the originals, so it must be kept secret.

    ``docs`` has ``doc_id`` and ``text``; a null text stays null, and texts
    without private data come back as they are. Repeated rows come back each.
    """
    docs = located(docs.select("doc_id", "text"))
    again = redrawn(entities(docs), key)
    if again.isEmpty():
        docs = docs.withColumn("again", F.lit(None).cast("map<string,int>"))
    else:
        mentions = docs.mapInArrow(_mentions, "_at struct<file:string,row:bigint>, kind string, entity string")
        attempts = mentions.join(again, ["kind", "entity"]).groupBy("_at").agg(F.map_from_entries(F.collect_set(
            F.struct(F.concat_ws(" ", "kind", "entity"), "attempt"))).alias("again"))
        docs = docs.join(attempts, "_at", "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
        for batch in batches:
            texts, places = [], []
            for text, attempts in zip(batch.column("text").to_pylist(), batch.column("again").to_pylist()):
                attempts, made, at, length, own = dict(attempts or ()), [], 0, 0, []
                for start, end, kind in detect(text or ""):
                    entity = identity(kind, text[start:end])
                    new = render(surrogate(kind, entity, key, attempts.get(f"{kind} {entity}", 0)), kind, text[start:end])
                    made += [text[at:start], new]
                    own.append({"kind": kind, "start": length + start - at, "length": len(new)})
                    length += start - at + len(new)
                    at = end
                texts.append("".join([*made, text[at:]]) if made else text)
                places.append(own)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                   "replaced": pa.array(places, pa.list_(place))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "again").mapInArrow(
        each, "doc_id long, text string, replaced array<struct<kind:string,start:int,length:int>>")


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which entities stand in which document."""
    for batch in batches:
        rows = [(row, kind, identity(kind, text[start:end]))
                for row, text in enumerate(batch.column("text").to_pylist()) for start, end, kind in detect(text or "")]
        yield pa.record_batch({"_at": batch.column("_at").take(pa.array([row for row, _, _ in rows], pa.int64())),
                               "kind": pa.array([kind for _, kind, _ in rows], pa.string()),
                               "entity": pa.array([entity for _, _, entity in rows], pa.string())})


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with surrogates for the private data in them.

    The key comes from the session setting ``KEY_CONF``. Without one, a random key
    serves for this run alone, and nobody can link its surrogates to other runs'.
    """
    key = spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    return replace(read_table(spark, data_dir, "documents"), key)
