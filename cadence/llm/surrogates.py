"""Replacing personal data by keyed surrogates of the same kind and format.

An entity's letters and digits are put through a keyed permutation of all
values of its format, so equal entities get equal surrogates in every
document and different ones stay different. What a permutation cannot rule
out is checked over the whole table: surrogates that meet, or that are
another entity of the corpus, are drawn again, and get longer when the format
has no free value.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import stored

LETTER = "A-Za-zÀ-ÖØ-öø-ÿА-Яа-яЁё"
TITLES = {
    "Mr": "m", "Mister": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Господин": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Госпожа": "f",
}
# Given names by gender and script, from which surrogates are drawn.
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Robert", "Simon", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Elena", "Emma", "Flora", "Helena", "Irene", "Julia", "Laura", "Maria", "Nora", "Olivia", "Paula", "Sofia", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Леонид", "Максим", "Олег", "Павел", "Роман", "Степан", "Тимур", "Юрий"),
    ("f", "cyrillic"): ("Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Ксения", "Лидия", "Марина", "Нина", "Ольга", "Полина", "Раиса", "София", "Юлия"),
}
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?!\w))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?![\w-])|(?<!\w)\(\d{3}\) \d{3}-\d{4}(?!\w)"
    r"|(?<![\w.+-])(?:1-)?\d{3}-\d{3}-\d{4}(?![\w-])|(?<![\w.+-])(?:1\.)?\d{3}\.\d{3}\.\d{4}(?!\w|[.-]\w))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
    r"|(?P<card>(?<![\w.-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-]))"
    r"|(?P<secret>(?<!\w)AKIA[A-Z0-9]{16}(?!\w)|(?<=password=)[^\s\"',;]+|(?<![\w])[0-9a-f]{40}(?!\w))"
    rf"|(?<![{LETTER}])(?P<title>{'|'.join(TITLES)})(?P<gap>\.? )(?P<name>[A-ZÀ-ÖØ-ÞА-ЯЁ][{LETTER}-]+(?: [A-ZÀ-ÖØ-ÞА-ЯЁ][{LETTER}-]+)?)"
)
# Words that may follow "Miss" in a title or sentence; alone, they are no mention of a person.
NO_NAMES = frozenset("a an and as at but by for from he her here his how i if in is it my no not of on or our she so that the their then there these they this those to was we what when where who why with you your".split())
# In texts without an e-mail address or password, entities start with one of these characters and not after a Latin letter.
STARTS = "+(0-9a-fA" + "".join(sorted({t[0] for t in TITLES}))
PLAIN_ENTITY = re.compile(f"(?<![A-Za-z])(?=[{STARTS}])(?:{ENTITY.pattern})")
# A password written like this is hidden already.
MASK = re.compile(r"[*•●∙·.…#_-]+")
# After so many draws in a value's own format, surrogates are lengthened, so that a free one always exists.
SAME_FORMAT = 3
# Each character is replaced by one of its own class; others stay.
CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "àáâãäåæèéêëìíîïòóôõöøùúûüý", "çðñþ")
# Syllables of composed names.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрстф" for v in "аеиоу"],
}


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key, digest_size=32).digest())


def _permuted(value: int, size: int, key: bytes, tweak: str) -> int:
    """The value's place in a keyed permutation of range(size): a Feistel network, walked until it lands in the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            left, right = right, left ^ (_number(key, tweak, turn, half, right) & mask)
        value = left << half | right
        if value < size:
            return value


def permuted_text(text: str, key: bytes, tweak: str, classes: list[str]) -> str:
    """Replaces each character that has a class (else "") by one of the same class; different texts stay different."""
    size, value = 1, 0
    for char, own in zip(text, classes):
        if own:
            value, size = value * len(own) + own.index(char), size * len(own)
    value, out = _permuted(value, size, key, f"{tweak}\0{classes}"), []
    for char, own in zip(reversed(text), reversed(classes)):
        if own:
            value, place = divmod(value, len(own))
            char = own[place]
        out.append(char)
    return "".join(reversed(out))


def _drawn_text(length: int, alphabet: str, key: bytes, *of: object) -> str:
    return "".join(alphabet[_number(key, *of, k) % len(alphabet)] for k in range(length))


def _class(char: str) -> str:
    return next((c for c in CLASSES if char in c), "")


def _luhn(digits: str) -> int:
    """The check digit that follows these digits."""
    return -sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def entities(text: str) -> Iterator[re.Match]:
    """The entities of a text; a masked password is none, nor is a number of a card's form without a valid check digit."""
    pattern = ENTITY if "@" in text or "password=" in text else PLAIN_ENTITY
    for found in pattern.finditer(text):
        if found.lastgroup == "secret" and MASK.fullmatch(found["secret"]):
            continue
        digits = canonical(found)[1] if found.lastgroup == "card" else ""
        if not digits or _luhn(digits[:-1]) == int(digits[-1]):
            yield found


def canonical(found: re.Match) -> tuple[str, str]:
    """An entity's kind and its value without the spelling that may differ between mentions."""
    kind = found.lastgroup
    if kind == "name":
        return "name-" + TITLES[found["title"]], found["name"].lower()
    value = found[kind]
    if kind in ("phone", "card"):
        return kind, "".join(c for c in value if c.isdigit())
    return kind, value if kind == "secret" else value.lower()


def drawn_parts(kind: str, value: str) -> list[tuple[str, str]]:
    """What surrogates are drawn for: a name's given and family name apart, anything else as a whole."""
    if not kind.startswith("name"):
        return [(kind, value)]
    *given, family = value.split(" ")
    return [("given" + kind[4:], g) for g in given] + [("family", family)]


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of all entities in order, with the untitled mentions of people who have a title elsewhere in the text."""
    found = [(*m.span(m.lastgroup), *canonical(m)) for m in entities(text)]
    known: dict[str, tuple[str, str]] = {}
    for start, end, kind, value in found:
        family = value.rpartition(" ")[2]
        if kind.startswith("name") and family not in NO_NAMES:
            for written, meant in ((text[start:end], value), (text[start:end].rpartition(" ")[2], family)):
                known.setdefault(written, (kind, meant))
                known.setdefault(written.upper(), (kind, meant))
    if not known:
        return found
    names = "|".join(map(re.escape, sorted(known, key=len, reverse=True)))
    starts = [start for start, *_ in found]
    untitled = []
    for m in re.finditer(rf"(?<!\w)(?:{names})(?!\w)", text):
        after = bisect(starts, m.start())
        if (not after or found[after - 1][1] <= m.start()) and (after == len(found) or m.end() <= starts[after]):
            untitled.append((*m.span(), *known[m[0]]))
    return sorted(found + untitled)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of a canonical value, canonical itself."""
    tweak, longer = f"{kind}\0{attempt}", max(0, attempt + 1 - SAME_FORMAT)
    if kind == "ip":
        number = 0
        for part in value.split("."):
            number = number * 256 + int(part)
        number = _permuted(number, 1 << 32, key, tweak)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        body = value[0] + permuted_text(value[1:-1], key, tweak, [CLASSES[2]] * (len(value) - 2))
        return body + str(_luhn(body))
    if kind == "phone":
        code = max(0, len(value) - 10)
        # Area and exchange codes that start with 2 to 9 keep doing so.
        classes = [("01" if d in "01" else "23456789") if k in (0, 3) else CLASSES[2] for k, d in enumerate(value[code:])]
        return value[:code] + permuted_text(value[code:], key, tweak, classes) + _drawn_text(longer, CLASSES[2], key, tweak, value)
    if kind == "email":
        name, at, host = value.partition("@")
        host, dot, suffix = host.rpartition(".")
        own = lambda part, of: permuted_text(part, key, f"{of}{attempt}", [("abcdefghijklmnopqrstuvwxyz" if c.isalpha() else CLASSES[2]) if c.isascii() and c.isalnum() else "" for c in part])
        return own(name, "mailbox") + _drawn_text(longer, CLASSES[2], key, tweak, value) + at + own(host, "host") + dot + suffix
    if kind == "secret":
        fixed = 4 if re.fullmatch("AKIA[A-Z0-9]{16}", value) else 0
        classes = ["0123456789abcdef" if re.fullmatch("[0-9a-f]+", value) and not value.isdigit() else "0123456789" if c.isdigit() and c.isascii() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if "A" <= c <= "Z" else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z" else "" for c in value[fixed:]]
        if not any(classes) or not value.isascii():
            # Characters without a class would stay in clear.
            return _drawn_text(len(value) + longer, "abcdefghijklmnopqrstuvwxyz0123456789", key, tweak, value)
        return value[:fixed] + permuted_text(value[fixed:], key, tweak, classes) + _drawn_text(longer, CLASSES[2], key, tweak, value)
    script = "cyrillic" if re.search("[а-яё]", value) else "latin"
    syllables = SYLLABLES[script]
    if kind == "family":
        return permuted_text(value, key, tweak, [_class(c) for c in value]) + "".join(syllables[_number(key, tweak, value, k) % len(syllables)] for k in range(longer))
    # The first to draw a listed name has it alone; others get it with a composed one, from a space that grows with each draw.
    names, number = GIVEN[kind[-1], script], _number(key, tweak, value)
    number, listed = divmod(number, len(names))
    composed = ""
    for _ in range(attempt and attempt + 2):
        number, k = divmod(number, len(syllables))
        composed += syllables[k]
    return names[listed].lower() + (f"-{composed}" if composed else "")


def in_style_of(new: str, old: str) -> str:
    """Writes a canonical value with the separators and capitals of the replaced text."""
    if new.isdigit():
        digits = iter(new)
        return "".join([next(digits) if c.isdigit() else c for c in old] + list(digits))
    if old.isupper():
        return new.upper()
    return re.sub(r"(^|[ -])(\w)", lambda m: m[1] + m[2].upper(), new) if old[:1].isupper() else new


def replace_entities(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of the entities replaced."""
    out, kinds, at = [], [], 0
    for start, end, kind, value in mentions(text):
        kinds.append(kind.partition("-")[0])
        made = " ".join(surrogate(*part, attempts.get(part, 0), key) for part in drawn_parts(kind, value))
        out += [text[at:start], made if kind == "secret" else in_style_of(made, text[start:end])]
        at = end
    return "".join([*out, text[at:]]), kinds


def redrawn_entities(found: DataFrame, key: bytes) -> DataFrame:
    """Of the distinct (kind, value) found, those whose first surrogate is taken, with the ``attempt`` that is free."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, a, key) for k, v, a in zip(kind, value, attempt)], dtype=object)

    drawn = stored(found.withColumn("attempt", F.lit(0)).withColumn("new", draw("kind", "value", "attempt")), "surrogates")
    while True:
        real = found.select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
        # Of the entities that meet in one surrogate, the one drawn first keeps it.
        keeper = drawn.groupBy("kind", "new").agg(F.min_by("value", F.struct("attempt", "value")).alias("keeper"))
        checked = drawn.join(keeper, ["kind", "new"]).join(real, ["kind", "new"], "left")
        # A given name may be another person's, as the family name is nobody's.
        taken = F.when(F.col("kind").startswith("given"), F.col("new") == F.col("value")).otherwise(F.col("real").isNotNull())
        again = taken | (F.col("keeper") != F.col("value"))
        if not checked.where(again).take(1):
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        attempt = F.col("attempt") + again.cast("int")
        drawn = stored(checked.select("kind", "value", attempt.alias("attempt")).withColumn("new", draw("kind", "value", "attempt")), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the text with surrogates, ``n_entities`` and the sorted ``kinds`` found.

    Finds e-mail addresses, phone and card numbers, IP addresses, access keys
    and passwords, and names after a title with their other mentions in the text. All other text stays as it is; a
    null text stays null. Ids are unique; other columns are ignored.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("body"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(i, *e) for i, text in zip(batch["id"], batch["body"]) if text for e in {part for *_, kind, value in mentions(text) for part in drawn_parts(kind, value)}], columns=["id", "kind", "value"])

    found = stored(rows.mapInPandas(find, "id long, kind string, value string"), "entities")
    redrawn = stored(redrawn_entities(found.select("kind", "value").distinct(), key), "redrawn")

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, text, own in zip(batch["id"], batch["body"], batch["own"]):
                new, kinds = replace_entities(text, key, {(e["kind"], e["value"]): e["attempt"] for e in own} if own is not None else {}) if text else (text, [])
                out.append((i, new, len(kinds), sorted(set(kinds))))
            yield pd.DataFrame(out, columns=["id", "text", "n_entities", "kinds"])

    none = F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>")
    # Only documents with a redrawn entity are joined with their list.
    lists = stored(found.join(redrawn, ["kind", "value"]).groupBy("id").agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("own")), "redrawn-lists")
    rows = rows.join(lists, "id", "left") if lists.take(1) else rows.withColumn("own", none)
    return rows.select("id", "body", "own").mapInPandas(replace, "id long, text string, n_entities long, kinds array<string>").withColumnsRenamed({"id": id_col, "text": text_col})
