"""Replacement of personal data and secrets by keyed surrogates of the same type and format.

A surrogate depends on a secret key and on the value, so the same person or
address gets the same surrogate in every document. It keeps the format: digits
stay digits, letters keep their case and script, separators stay. Card numbers
keep a valid check digit, IP addresses valid parts, and names
follow the gender of the title before them, if any, and their script.

Names are found after a title or another cue, such as "my name is", and then
wherever the same text repeats them.

All distinct values of the corpus are checked for collisions: where two values
would share a surrogate, or a surrogate equals a real value, all but one draw
again until every surrogate is unique.

Defined cases: NULL texts stay NULL and have no entities. Values are compared
without regard to case. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.llm.storage import Workspace, small_side
from stayspark.llm.words import text_key

MAX_DRAWS = 50
KEY = "corpus surrogates"  # the default for trials; production runs pass a secret

# Titles by the gender they tell.
TITLES = {"m": "Mr|Herrn?|Monsieur|Señor|Sr|Господин|Пан", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Пані"}
_WORD = r"(?:[A-ZÀ-ÞА-ЯІЇЄ][a-zß-ÿа-яіїє]*(?:['’-][A-ZÀ-ÞА-ЯІЇЄ]?[a-zß-ÿа-яіїє]+)*)"
_NAME = rf"{_WORD}(?: (?:(?:von|van|de|der|la|del|di) ){{0,2}}{_WORD}){{0,2}}"
# Words before a name that tell no gender.
CUES = ("Dr|Prof|Professor|Doctor|Docteur|Доктор|Профессор|[Mm]y name is|[Nn]ame:|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo"
        "|[Мм]еня зовут|Dear|Lieber?|Cher|Chère|Querid[oa]|Estimad[oa]")
_NO_NAME = rf"(?!(?:{TITLES['m']}|{TITLES['f']}|Dr|Prof|Professor|Sir|Madam|All|Customers?|Friends?|Team|Colleagues?|Guests?)\b)"
_ACADEMIC = r"\b\.? (?:(?:Dr|Prof)\b\.? )*"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{12,}\b|\bgh[pousr]_[A-Za-z0-9]{20,}\b"
              r"|(?i:\b(?:token|password|passwd|secret|api_?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>[A-Za-z0-9+/_.-]{8,})",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\w+])\+(?=\d(?:[ ./()-]{0,3}\d){7,14}(?!\w))\d{1,3}[ .-](?:\(\d{1,4}\)[ .-]?)?\d{1,8}(?:[ ./-]\d{2,8}){1,6}(?!\w)"
             r"|(?<![\w+])0[1-9](?:[ .-]\d{2}){4}(?!\w)|(?<![\w+])(?:0[1-9]\d{1,3}[ /-]|\(0[1-9]\d{1,3}\) ?)\d{5,8}(?!\w)"
             r"|(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w)|(?<![\w+])\+\d{8,15}(?!\w)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name_m": rf"\b(?:{TITLES['m']}){_ACADEMIC}(?P<m>{_NAME})",
    "name_f": rf"\b(?:{TITLES['f']}){_ACADEMIC}(?P<f>{_NAME})",
    "name_n": rf"\b(?:{CUES})(?:\b|(?<=:))\.? {_NO_NAME}(?P<n>{_NAME})",
}
_FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_CAPITALISED = re.compile(r"\b[A-ZÀ-ÞА-ЯІЇЄ]\w*(?:['’-](?!s\b)\w+)*")
_HINT = r"[0-9@]|\b(?:" + "|".join([*TITLES.values(), CUES]) + r"|(?i:token|password|passwd|secret|api_?key))\b"
_PART = {"secret": "value", "name_m": "m", "name_f": "f", "name_n": "n"}  # groups that leave the words before a value alone

_SYLLABLES = {"latin": ("ba", "den", "ka", "lor", "mi", "nel", "ro", "sal", "tu", "ver", "wi", "zan", "fe", "gil", "ha", "jo"),
              "cyrillic": ("ба", "ден", "ка", "лор", "ми", "нел", "ро", "сал", "ту", "вер", "ви", "зан", "фе", "гил", "ха", "йо")}
_ENDINGS = {("latin", "m"): "on", ("latin", "f"): "a", ("latin", "n"): "is",
            ("cyrillic", "m"): "ов", ("cyrillic", "f"): "ова", ("cyrillic", "n"): "ко"}


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every entity, from left to right; a name found once is found wherever the text repeats it."""
    found = list(_cued_entities(text))
    names = {}
    for kind, start, end in found:
        if kind.startswith("name") and end - start > 1:
            names.setdefault(text[start:end], kind)
    if not names:
        return found
    for name, kind in list(names.items()):
        names.setdefault(name.upper(), kind)
    out, at = [], 0
    for kind, start, end in [*found, (None, len(text), len(text))]:
        out += [(names[word[0]], word.start(), word.end()) for word in _CAPITALISED.finditer(text, at, start) if word[0] in names]
        out += [(kind, start, end)] if kind else []
        at = end
    return out


def _cued_entities(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _FOUND.finditer(text):
        kind = match.lastgroup if match.lastgroup in PATTERNS else next(k for k in PATTERNS if match.group(k) is not None)
        part = _PART.get(kind)
        start, end = match.span(part) if part and match.group(part) is not None else match.span(kind)
        if kind.startswith("name"):  # each name on its own, so a surname alone gets the same surrogate
            for word in _CAPITALISED.finditer(text, start, end):
                yield kind, word.start(), word.end()
        else:
            yield kind, start, end


def _checked(digits: list[int]) -> int:
    """Sum of a card number's digits by the Luhn rule; valid if it ends in 0."""
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits)))


def surrogate(kind: str, value: str, key: str, draw: int = 0) -> str:
    """The replacement of ``value``; each ``draw`` gives another one."""
    plain = value.casefold()
    seed = hmac.new(key.encode(), f"{kind}\0{draw}\0{plain}".encode(), hashlib.sha512).digest()
    stream = int.from_bytes(seed, "big")

    def pick(n: int) -> int:
        nonlocal stream, seed
        if stream < 1 << 64:
            seed = hashlib.sha512(seed).digest()
            stream = int.from_bytes(seed, "big")
        stream, out = divmod(stream, n)
        return out

    if kind.startswith("name"):
        script = "cyrillic" if re.search("[А-яІЇЄіїє]", value) else "latin"
        syllables = _SYLLABLES[script]
        return "".join(syllables[pick(16)] for _ in range(3 + draw // 4)).capitalize() + _ENDINGS[script, kind[-1]]
    if kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    keep = 0  # leading characters that tell the type or country
    if kind == "email":
        keep_from = value.rindex(".")
    else:
        keep_from = len(value)
        prefix = re.match(r"AKIA|gh[pousr]_|\+\d{1,3}(?=\D)|[A-Z]{2}(?=\d{2})" if kind in ("secret", "phone", "iban") else "$^", value)
        keep = prefix.end() if prefix else int(kind == "phone" and value.startswith("0"))
    out = []
    for k, c in enumerate(value):
        if k < keep or k >= keep_from or not c.isascii() or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(pick(10) if k else 1 + pick(9)))
        elif kind == "secret" and re.fullmatch("[0-9a-fA-F]", c) and re.fullmatch("[0-9a-fA-F]+", value[keep:]):
            out.append("abcdef"[pick(6)].upper() if c.isupper() else "abcdef"[pick(6)])
        else:
            letter = chr(97 + pick(26))
            out.append(letter.upper() if c.isupper() and kind != "email" else letter)
    if kind == "card" and _checked([int(c) for c in value if c.isdigit()]) % 10 == 0:
        last = max(k for k, c in enumerate(out) if c.isdigit())
        out[last] = "0"
        out[last] = str(-_checked([int(c) for c in out if c.isdigit()]) % 10)
    return "".join(out)


def _distinct_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, kinds, values = [], [], []
        for k, text in enumerate(batch.column(1).to_pylist()):
            for kind, value in {(kind, text[start:end]) for kind, start, end in entities(text)}:
                keys.append(k)
                kinds.append(kind)
                values.append(value)
        yield pa.record_batch([batch.column(0).take(pa.array(keys, pa.int64())), pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                              names=["key", "kind", "value"])


def _surrogates(key: str) -> Callable:
    @F.arrow_udf("string")
    def draw(kind: pa.Array, value: pa.Array, draws: pa.Array) -> pa.Array:
        return pa.array([surrogate(k, v, key, d) for k, v, d in zip(kind.to_pylist(), value.to_pylist(), draws.to_pylist(), strict=True)], pa.string())
    return draw


def redraws(found: DataFrame, key: str, work: Workspace) -> DataFrame:
    """(kind, plain, draws) of the values of ``found`` (kind, value) whose first surrogate is not free."""
    draw = _surrogates(key)
    # One spelling stands for all, as case does not matter to the surrogate's identity.
    values = work.save(found.groupBy("kind", F.lower("value").alias("plain")).agg(F.min("value").alias("value")), "values")
    taken = values.select("plain").distinct()
    pending, settled, out = values.withColumn("draws", F.lit(0)), None, []
    for _ in range(MAX_DRAWS):
        drawn = work.save(pending.withColumn("new", F.lower(draw("kind", "value", "draws"))), "drawn")
        busy = taken if settled is None else taken.unionByName(settled)
        first = drawn.groupBy("new").agg(F.min(F.struct("kind", "plain")).alias("first")).join(
            busy.select(F.col("plain").alias("new"), F.lit(True).alias("busy")).distinct(), "new", "left")
        lost = F.coalesce("busy", F.lit(False)) | (F.col("first") != F.struct("kind", "plain"))
        judged = work.save(drawn.join(first, "new").select("kind", "plain", "value", "draws", "new", lost.alias("lost")), "judged")
        won = judged.where("not lost")
        out.append(won.where("draws > 0").select("kind", "plain", "draws"))
        settled = won.select(F.col("new").alias("plain")) if settled is None else settled.unionByName(won.select(F.col("new").alias("plain")))
        pending = judged.where("lost").select("kind", "plain", "value", (F.col("draws") + 1).alias("draws"))
        if not pending.take(1):
            result = out[0]
            for more in out[1:]:
                result = result.unionByName(more)
            return work.save(result, "redraws")
    raise RuntimeError(f"values without a free surrogate after {MAX_DRAWS} draws")


def replace_entities(text: str, key: str, draws: dict[tuple[str, str], int]) -> tuple[str, int]:
    """``text`` with surrogates, and how many values it held."""
    out, at, n = [], 0, 0
    for kind, start, end in entities(text):
        value = text[start:end]
        out += [text[at:start], surrogate(kind, value, key, draws.get((kind, value.lower()), 0))]
        at, n = end, n + 1
    return "".join([*out, text[at:]]), n


def _replacer(key: str) -> Callable:
    @F.arrow_udf("struct<text:string,entities:bigint>")
    def replace(texts: pa.Array, redrawn: pa.Array) -> pa.Array:
        done = [(None, 0) if text is None else replace_entities(text, key, {(r["kind"], r["plain"]): r["draws"] for r in again or ()})
                for text, again in zip(texts.to_pylist(), redrawn.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["text", "entities"])
    return replace


def with_surrogates(documents: DataFrame, key: str = KEY) -> DataFrame:
    """(doc_id, text, entities): every row of ``documents`` (doc_id, text) with its values replaced, and their number."""
    work = Workspace(documents.sparkSession, "surrogates")
    suspect = F.coalesce(F.col("text").rlike(_HINT), F.lit(False))
    found = work.save(documents.where(suspect).select(text_key(F.col("text")).alias("key"), "text").mapInArrow(
        _distinct_entities, "key struct<hash:bigint,length:int>, kind string, value string"), "found")
    again = redraws(found, key, work)
    per_text = found.withColumn("plain", F.lower("value")).join(small_side(again), ["kind", "plain"]).groupBy(F.col("key").alias("of")).agg(
        F.collect_set(F.struct("kind", "plain", "draws")).alias("redrawn"))  # at most one text's own values
    per_text = small_side(work.save(per_text, "redrawn"))
    rows = documents.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(per_text, F.col("key") == F.col("of"), "left")
    done: Column = _replacer(key)(F.when(suspect, F.col("text")), F.col("redrawn"))
    return rows.select("doc_id", "text", suspect.alias("suspect"), done.alias("done")).select(
        "doc_id", F.when(F.col("suspect"), F.col("done.text")).otherwise(F.col("text")).alias("text"),
        F.coalesce("done.entities", F.lit(0)).alias("entities"))


def documents_with_surrogates(spark, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return with_surrogates(spark.read.parquet(f"{folder}/documents.parquet"))
