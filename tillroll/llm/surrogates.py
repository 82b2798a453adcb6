"""Personal data replaced by surrogates that keep a text natural.

E-mail addresses, phone, card, account and social security numbers, IP
addresses, secrets and names of people are found by pattern.  Each gets a
replacement of its own kind: a phone number keeps its country code and
punctuation, a card number its check digit's validity, a name its gender
and script.

The replacement is a keyed permutation of all strings of one format.  So
an entity has the same surrogate wherever it occurs in the corpus, two
entities never share one, and tasks need not talk to each other.  This
also holds where a surrogate happens to equal another entity of the text.

What is permuted is the entity itself, not its spelling: the digits of a
phone or card number without its country code and punctuation, an address
in lower case.  The result is written in the format that was found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.keyed_permutation import KeyedPermutation
from tillroll.llm.names import NAME_LIST, NAME_PATTERNS
from tillroll.sources.tables import table_path

HEX = "[0-9A-Fa-f]{1,4}"
YEAR = r"(?:1[89]|20)\d\d"
DATE = rf"(?:{YEAR}[ ./-]{{1,3}}(?:\d\d?[ ./-]\d\d?|{YEAR})|\d\d?[ ./-]\d\d?[ ./-]{YEAR})(?!\d)"

NO_PHONE = r"(?:\d{1,3}\.\d{3,}[ ,]{1,2}-?\d{1,3}\.\d{3,}|[1-9]\d(?: [1-9]\d)+|\d{4}(?: \d{4}){2,})(?!\d|[ ./-]\d)"

# Country codes of one and two digits; all others have three.
SHORT_CODES = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")

# Kind, a character that every match has (0 stands for any digit), and the pattern.
PATTERNS = (
    ("email", "@", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")),
    ("secret", None, re.compile(r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|sk-[A-Za-z0-9_-]{20,}"
                                r"|gh[pousr]_[A-Za-z0-9]{30,})\b")),
    ("secret", "=", re.compile(r"(?i)(?<=password = \")[^\"\s]{6,}(?=\")|(?<=password=)[^\"'\s;,&]{6,}"
                               r"|(?<=token = \")[^\"\s]{8,}(?=\")|(?<=api_key = \")[^\"\s]{8,}(?=\")")),
    ("iban", "0", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")),
    ("ip", "0", re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")),
    ("ip", ":", re.compile(rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|(?:{HEX}:){{2,7}}:|::{HEX}(?::{HEX}){{1,6}})"
                          r"(?![\w:])")),
    ("ssn", "0", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    # With a country code, 7 to 15 digits in any groups.
    ("phone", "0", re.compile(r"(?<![\w+])(?:\+|00[ ]?(?=[1-9]))\(?\d(?:[ ./()-]{0,3}\d){6,14}(?!\w)")),
    # Without one, as many in groups of two or more, or in one group after a 0; but no dates, spans of years, decimals,
    # coordinates, lists of small numbers or order numbers.
    ("phone", "0", re.compile(rf"(?<![\w+])(?<!\d[./-])(?<!\d{{4}} )(?!{DATE}|{NO_PHONE}|[1-9]\d*\.\d+(?!\d|[ ./-]\d))(?=\(|0[1-9]\d{{7,}}|\d{{2,}}\)?[ ./-]{{1,3}}\(?\d\d)"
                             r"\(?(?=\d\d)\d(?:(?:\)?[ ./-]{1,3}\(?(?=\d\d)|\)(?=\d\d))?\d){6,14}(?!\w|-\d)")),
    ("card", "0", re.compile(r"(?<!\w)(?:\d{4}[ -]){3}\d{1,7}(?!\w)|(?<!\w)\d{13,19}(?!\w)")),
    *(("name", None, pattern) for pattern in NAME_PATTERNS),
)

NAME_PART = re.compile(r"(?!(?:[a-z]+|al|el)\b)[^\W\d_]+(?:['’][^\W\d_]+)*")     # without particles such as "van"


def _check_digit(digits: list[int]) -> int:
    doubled = [digit * 2 - 9 * (digit > 4) for digit in digits[::-2]]
    return -(sum(doubled) + sum(digits[-2::-2])) % 10


class Surrogates:
    """Replacements of single entities under one key."""

    def __init__(self, key: bytes):
        self.permutation = KeyedPermutation(key)

    def of(self, kind: str, entity: str) -> str:
        return getattr(self, f"_{kind}", lambda text: self.permutation.move_text(kind, text))(entity)

    def _digits(self, kind: str, entity: str, kept: int, last: int = 0) -> str:
        """Replace the digits of an entity but for the first ``kept`` and the ``last``."""
        digits = [character for character in entity if character.isdigit()]
        moved = "".join(digits[kept:len(digits) - last])
        if moved:
            moved = self.permutation.move_text(kind, moved)
        new = iter([*digits[:kept], *moved, *digits[len(digits) - last:]])
        return "".join(next(new) if character.isdigit() else character for character in entity)

    def _email(self, entity: str) -> str:
        name, _, ending = entity.rpartition(".")
        folded = name.lower() if len(name.lower()) == len(name) else name
        moved = self.permutation.move_text("email", folded)
        cased = (new.upper() if old.isupper() and len(new.upper()) == 1 else new for old, new in zip(name, moved))
        return f"{''.join(cased)}.{ending}"

    def _phone(self, entity: str) -> str:
        """Keep the country code, or the 0 that stands for it, so that both ways to write a number agree."""
        abroad = re.match(r"\(?\+|00", entity)
        digits = "".join(filter(str.isdigit, entity))
        kept = 0
        if abroad:
            kept = 2 * (abroad[0] == "00")
            short = SHORT_CODES.match(digits, kept)
            kept += len(short[0]) if short else 3
        return self._digits("phone", entity, kept + digits.startswith("0", kept))

    def _ip(self, entity: str) -> str:
        if ":" in entity:
            digits = entity.replace(":", "")
            shape = re.sub("[^:]", "0", entity)
            moved = iter(f"{self.permutation.move(f'ip:{shape}', int(digits, 16), 16 ** len(digits)):0{len(digits)}x}")
            return "".join(":" if place == ":" else next(moved) for place in shape)
        value = int.from_bytes(bytes(map(int, entity.split("."))), "big")
        return ".".join(map(str, self.permutation.move("ip", value, 1 << 32).to_bytes(4, "big")))

    def _card(self, entity: str) -> str:
        digits = [int(character) for character in entity if character.isdigit()]
        moved = self._digits("card", entity, 0, last=1)
        offset = digits[-1] - _check_digit(digits[:-1])     # 0 for a valid number, and kept
        return moved[:-1] + str((_check_digit([int(c) for c in moved[:-1] if c.isdigit()]) + offset) % 10)

    def _secret(self, entity: str) -> str:
        if not re.fullmatch("[0-9a-f]+|[0-9A-F]+", entity):
            return self.permutation.move_text("secret", entity)
        moved = f"{self.permutation.move('hex', int(entity, 16), 16 ** len(entity)):0{len(entity)}x}"
        return moved if entity == entity.lower() else moved.upper()

    def _name(self, entity: str) -> str:
        return NAME_PART.sub(lambda part: self.name_part(part[0]), entity)

    def name_part(self, name: str) -> str:
        if name not in NAME_LIST:
            return self.permutation.move_text("surname", name)
        names = NAME_LIST[name]
        return names[self.permutation.move(names[0], names.index(name), len(names))]


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of what was replaced, in order of their place."""
    found: list[tuple[int, int, str]] = []
    has_digit = re.search("[0-9]", text) is not None
    for kind, needed, pattern in PATTERNS:
        if needed is None or (has_digit if needed == "0" else needed in text):
            found += [(*match.span(pattern.groups), kind) for match in pattern.finditer(text)]
    if not found:
        return text, []
    # A person's later mentions by one name only get that part of the surrogate.
    names = {text[begin:end] for begin, end, kind in found if kind == "name"}
    parts = {part for name in names for part in NAME_PART.findall(name) if len(part) > 1}
    if parts:
        # Scripts without spaces have no word boundaries.
        mentions = re.compile("|".join(re.escape(part) if part[0] >= "\u2e80" else rf"\b{re.escape(part)}\b"
                                       for part in sorted(parts, key=len, reverse=True)))
        found += [(*match.span(), "given_name" if match[0] in NAME_LIST else "surname") for match in mentions.finditer(text)]
    make: dict[str, Callable[[str], str]] = {
        "given_name": surrogates.name_part, "surname": surrogates.name_part}
    chosen: dict[tuple[str, str], str] = {}
    pieces, kinds, done = [], [], 0
    for begin, end, kind in sorted(found, key=lambda item: (item[0], -item[1])):
        if begin < done:
            continue
        entity = text[begin:end]
        if (kind, entity) not in chosen:
            chosen[kind, entity] = make[kind](entity) if kind in make else surrogates.of(kind, entity)
        pieces += [text[done:begin], chosen[kind, entity]]
        kinds.append(kind)
        done = end
    return "".join([*pieces, text[done:]]), kinds


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` with surrogates in column text, and the replaced ``entity_kinds``.

    The same ``key`` gives the same surrogates in every run; keep it
    secret, since it can undo them.  A null text stays null.  A column
    named entity_kinds is replaced; all others stay as they are.
    """
    kept = [field for field in docs.schema if field.name.lower() != "entity_kinds"]
    schema = T.StructType([*kept, T.StructField("entity_kinds", T.ArrayType(T.StringType()))])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in batches:
            done = [(None, []) if text is None else replace_entities(text, surrogates) for text in batch["text"].to_pylist()]
            columns = [pa.array([text for text, _ in done], batch.schema.field(i).type) if field.name == "text" else batch.column(i)
                       for i, field in enumerate(kept)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([kinds for _, kinds in done], pa.list_(pa.string()))], schema.names)

    return docs.select(*[F.col(f"`{field.name}`") for field in kept]).mapInArrow(replace, schema)


def run_surrogate_replacement(spark: SparkSession, folder: str, key: str = "replace this key in production") -> DataFrame:
    """Texts of the documents table without personal data, and how many entities each held."""
    replaced = replace_personal_data(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"), key)
    return replaced.select("doc_id", "text", "entity_kinds", F.size("entity_kinds").cast("long").alias("n_entities"))
