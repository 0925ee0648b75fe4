"""Replace personal data and secrets by keyed surrogates of the same type and format.

Every entity is mapped by a keyed permutation of all strings of its format: digits to digits,
letters to letters of the same script and case, separators in place. A permutation gives
different entities different surrogates, and the same entity the same one in every document
and spelling of its separators, without any shared table. It is built to have no fixed
points, so nothing keeps its real value. `shared_surrogates` checks distinctness over a corpus.

What each type keeps: phone numbers their country code; card numbers the first digit and whether
the check digit is right; e-mail addresses the top-level domain, and domains reserved for
examples; names their title and the ending that carries gender, with vowels and consonants
in place. A name found with its title is also replaced where the document repeats it without.

Defined cases: a secret is a value of at least 6 characters after its label, and keeps its
punctuation; a NULL text stays NULL, an empty one empty; text outside entities is never changed;
extra columns pass through.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm.tables import read

ROUNDS = 6

EMAIL = re.compile(r"[^\W_][\w.+%-]*@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+")
NUMBERS = re.compile(
    r"(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w))"
    r"|(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w.-])\d{4}(?:[ -]?\d{4}){3}(?!\w)|(?<![\w.-])3\d{3}[ -]?\d{6}[ -]?\d{5}(?!\w))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
)
SECRET = re.compile(
    r"""(?:(?<![^\W_])|(?-i:(?<=[a-z])(?=[A-Z])))(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)(?:[_-][a-z0-9]+){0,4}+"""
    r"""\\?["']?\s*(?::=|=>|={1,3}|:(?!:))(?:[ \t]*(?:"(?P<double>(?:[^"\\\n]|\\.){6,}+)"|'(?P<single>(?:[^'\\\n]|\\.){6,}+)'"""
    r"""|["']?(?!["'])(?P<plain>(?:(?![&,;][\w-]+=|["'`](?:[\s,;:)\]}>]|$)|</)\S){6,}(?<![.,;:!?)\]}>"'`])))"""
    r"""|\s*["']?(?P<below>[a-z0-9+/_-]{16,}))""",
    re.I,
)
"""A label, alone or as part of a longer name, and its value: all between quotes, or up to a space."""
NAME = re.compile(
    r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа)\b\.? "
    r"(?P<name>[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+(?:[ -][^\W\d_a-zß-öø-ÿа-я][^\W\d_]+){0,2})"
)
TITLE_HINT = re.compile(r"M[rs]|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Sr|Госпо")
RESERVED = ("example.com", "example.org", "example.net", "example")

TWO_DIGIT_CODES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
"""Calling codes of two digits; 1 and 7 have one, all others three."""

DIGITS = "0123456789"
ALPHABETS = [
    "bcdfghjklmnpqrstvwxz",
    "aeiouy",
    "áàâäãåæéèêëíìîïóòôöõøúùûüýÿœ",
    "çñßšžðþ",
    "бвгджзйклмнпрстфхцчшщ",
    "аеёиоуыэюя",
    "βγδζθκλμνξπρστφχψ",
    "αεηιουω",
]
"""Letters that stand in for each other: consonants and vowels by script."""
LETTERS = {c: a for a in ALPHABETS for c in a}
HEX = "0123456789abcdef"


class Surrogates:
    """Keyed permutations of numbers and of strings over fixed alphabets."""

    def __init__(self, key: bytes):
        self.key = key

    def _noise(self, kind: str, turn: int, size: int, half: int) -> int:
        data = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=40).digest(), "big")

    def _shuffle(self, x: int, size: int, kind: str, back: bool = False) -> int:
        """A Feistel network on pairs of digits to the base sqrt(size), repeated until the
        result is below `size`."""
        base = 1 << ((size - 1).bit_length() + 1) // 2
        while True:
            left, right = divmod(x, base)
            for turn in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._noise(kind, turn, size, left)) % base, left
                else:
                    left, right = right, (left + self._noise(kind, turn, size, right)) % base
            x = left * base + right
            if x < size:
                return x

    def number(self, x: int, size: int, kind: str) -> int:
        """Image of x under a permutation of range(size) that moves every number."""
        return self._shuffle((self._shuffle(x, size, kind) + 1) % size, size, kind, back=True) if size > 1 else x

    def string(self, text: str, kind: str, alphabet_of: Callable[[str], str | None]) -> str:
        """`text` with every character that has an alphabet replaced; case and the rest stay."""
        places = [(i, alphabet_of(c.lower())) for i, c in enumerate(text)]
        places = [(i, a) for i, a in places if a]
        x, size = 0, 1
        for i, alphabet in places:
            x, size = x * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
        x = self.number(x, size, f"{kind}:{','.join(str(len(a)) + a[0] for _, a in places)}")
        out = list(text)
        for i, alphabet in reversed(places):
            x, place = divmod(x, len(alphabet))
            out[i] = alphabet[place].upper() if text[i] != text[i].lower() else alphabet[place]
        return "".join(out)

    def digits(self, text: str, kind: str, keep: int = 0) -> str:
        """`text` with all but its first `keep` digits replaced."""
        plain = "".join(c for c in text if c in DIGITS)
        new = iter(plain[:keep] + self.string(plain[keep:], f"{kind}:{plain[:keep]}", lambda c: DIGITS))
        return "".join(next(new) if c in DIGITS else c for c in text)

    def phone(self, text: str) -> str:
        plain = "".join(c for c in text if c in DIGITS)
        if not text.startswith("+") and len(plain) == 10:
            return self.digits("1" + text, "phone", 1)[1:]
        return self.digits(text, "phone", country_digits(plain))

    def ip(self, text: str) -> str:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        x = self.number(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, x.to_bytes(4, "big")))

    def card(self, text: str) -> str:
        plain = [int(c) for c in text if c in DIGITS]
        new = [int(c) for c in self.digits("".join(map(str, plain[:-1])), "card", 1)]
        new.append((plain[-1] - check_digit(plain[:-1]) + check_digit(new)) % 10)
        left = iter(new)
        return "".join(str(next(left)) if c in DIGITS else c for c in text)

    def ssn(self, text: str) -> str:
        return self.digits(text, "ssn")

    def secret(self, text: str) -> str:
        if len(text) >= 16 and all(c in HEX for c in text.lower()):
            shape = text.upper() if text != text.lower() else None
            new = self.string(text.lower(), "hex", lambda c: HEX)
            return new.upper() if shape else new
        return self.string(text, "secret", lambda c: DIGITS if c in DIGITS else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z" else LETTERS.get(c))

    def email(self, text: str) -> str:
        kinds = lambda c: DIGITS if c in DIGITS else LETTERS.get(c)
        user, _, domain = text.lower().rpartition("@")
        if not any(domain == r or domain.endswith("." + r) for r in RESERVED):
            labels, _, top = domain.rpartition(".")
            domain = f"{self.string(labels, 'domain', kinds)}.{top}"
        new = f"{self.string(user, 'email', kinds)}@{domain}"
        return new.upper() if text == text.upper() else new

    def name(self, text: str) -> str:
        return re.sub(r"[^\W\d_]+", lambda word: self._name(word[0]), text)

    def _name(self, word: str) -> str:
        keep = min(2, len(word) - 1)
        return self.string(word[: len(word) - keep], f"name:{word[len(word) - keep:].lower()}", LETTERS.get) + word[len(word) - keep :]


def country_digits(number: str) -> int:
    """Length of the calling code that an international number starts with."""
    return 1 if number[0] in "17" else 2 if number[:2] in TWO_DIGIT_CODES else 3


def check_digit(digits: list[int]) -> int:
    """Luhn check digit of the digits before it."""
    doubled = [d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and type of every entity, in order and without overlaps."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(m.lastgroup), "secret") for m in SECRET.finditer(text)]
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    found += [(*m.span(), m.lastgroup) for m in NUMBERS.finditer(text)]
    if TITLE_HINT.search(text):
        named = {word for m in NAME.finditer(text) for word in re.findall(r"[^\W\d_]+", m["name"])}
        if named:
            every = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(named)))})\b")
            found += [(*m.span(), "name") for m in every.finditer(text)]
    kept, end = [], 0
    for start, stop, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= end:
            kept.append((start, stop, kind))
            end = stop
    return kept


def replace_entities(df: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """`df` with surrogates in its texts, and a column `entities`: type, place in the new text,
    surrogate, and a keyed fingerprint of the original that only tells entities apart."""
    kind = "text string, entities array<struct<kind: string, start: int, surrogate: string, fingerprint: string>>"

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for texts in batches:
            rows = []
            for text in texts:
                parts, entities, at, shift = [], [], 0, 0
                for start, end, kind in find_entities(text) if text else ():
                    old = text[start:end]
                    new = getattr(surrogates, kind)(old)
                    if new != old:
                        plain = re.sub(r"[\s().+-]", "", old.lower()) if kind in ("phone", "card", "ssn") else old.lower()
                        mark = hashlib.blake2b(f"{kind}|{plain}".encode(), key=key, digest_size=16).hexdigest()
                        entities.append({"kind": kind, "start": start + shift, "surrogate": new, "fingerprint": mark})
                        parts += text[at:start], new
                        at, shift = end, shift + len(new) - len(old)
                rows.append(("".join((*parts, text[at:])) if text else text, entities))
            yield pd.DataFrame(rows, columns=["text", "entities"])

    replaced = df.withColumn("_new", F.pandas_udf(run, kind)(text_col))
    return replaced.withColumns({text_col: F.col("_new.text"), "entities": F.col("_new.entities")}).drop("_new")


def shared_surrogates(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity; empty unless something is wrong."""
    found = replaced.select(F.explode("entities").alias("e")).select("e.kind", F.lower("e.surrogate").alias("surrogate"), "e.fingerprint").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")


def surrogate_key(spark: SparkSession) -> bytes:
    """The session's secret `goalline.surrogate.key`, or a new one for this run."""
    own = spark.conf.get("goalline.surrogate.key", "")
    return hashlib.blake2b(own.encode(), digest_size=32).digest() if own else secrets.token_bytes(32)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data and secrets."""
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(texts, surrogate_key(spark)).withColumn("n_replaced", F.size("entities"))
