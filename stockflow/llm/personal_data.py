"""Personal data in texts: strict patterns, and boosted trees over loose candidates.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers; their spans are always kept. Loose generators propose further spans of the same
kinds, overlapping ones included: addresses written with "(at)", numbers with unusual or
missing signs. Boosted trees judge them by format and context. They learn from all
documents, in which strict spans are written anew in loose forms ("(at)", no "+",
other separators) where they stand. Counterexamples are numbers and mentions of a similar look,
and loose candidates that follow no word like "call" or "mail". The threshold is the lowest at
which held-back candidates are nearly all right.

Offsets count code points, end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.stages import reliable
from stockflow.llm.boosting import BINS, BoostedTrees

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![^\s<(,;:])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?:(?:\.| \. | ?(?:\(dot\)|\[dot\]) ?)[\w-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<!\w)[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?!\w)"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ./_-]{0,2}[0-9]){11,18}(?!\w)"),
    "phone": re.compile(r"(?<!\w)[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?!\w)"),
}
HINTS = re.compile(r"mail|phone|tel|call|fax|mobil|card|carte|karte|tarjeta|visa|ip|host|server|contact", re.I)
DIGIT, AT_SIGN = re.compile(r"[0-9]"), re.compile(r"@|\(at\)|\[at\]")
#: Common numbers that look like phone numbers; each # stands for a digit.
NUMBERS = ("20##-0#-1#", "1#.0#.19##", "19##-20##", "0#/1#/20##", "20##-0#-1# 1#", "# ### ###", "## ### ###", "#.#######", "978-#-##-######-#")
SPAN = "array<struct<kind:string,start:int,end:int,strict:boolean,score:double>>"
Span = tuple[int, int, str]
FEATURES = 17
MOST_CELLS = 1 << 18


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return not (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and without overlap within a kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, domain.end(), "email"))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    if not DIGIT.search(text):
        return found
    found += [(*m.span(), "ip") for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[Span]:
    """What the loose generators propose."""
    numbers, address = DIGIT.search(text), AT_SIGN.search(text)
    return [(*m.span(), kind) for kind, pattern in LOOSE.items() if (address if kind == "email" else numbers)
            for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it."""
    start, end, kind = span
    body, digits = text[start:end], _digits(text[start:end])
    before, after = text[max(0, start - 30):start], text[end:end + 10]
    return [
        KINDS.index(kind), len(body), len(digits), sum(c.isalpha() for c in body), sum(c in " -" for c in body),
        body.count("."), sum(c in "()[]" for c in body), body[0] == "+", "@" in body, len(digits) > 11 and luhn(digits),
        max((int(x) for x in re.findall(r"[0-9]{1,4}", body)), default=0), len(re.findall(r"[0-9]+", body)),
        bool(HINTS.search(before)), before[-1:].isalnum(), before[-1:] in ("=", "\"", "'", "/"), after[:1].isalnum(), after[:1] in ("\"", "'", "/", "%"),
    ]


def rewritten(text: str, span: Span) -> list[tuple[str, bool]]:
    """A strict span in loose forms (true), and similar texts that are no personal data (false)."""
    start, end, kind = span
    body = text[start:end]
    pick, groups, digits = random.Random(body), re.findall(r"[0-9]+", body), _digits(body)
    if kind == "email":
        name, domain = body.split("@")
        dot = pick.choice((".", ".", "(dot)", " [dot] ", " (dot) "))
        return [(name + at + domain.replace(".", dot), True) for at in pick.sample((" (at) ", "(at)", " [at] ", "[at]", " @ "), 2)] + [
            (f"{name} @{domain}", False), (f"{pick.randint(1, 99)} @ {pick.randint(1, 99)}.{pick.randint(10, 99)}", False)]
    if kind == "ip":
        sign, large = pick.choice((" . ", ". ", " .")), list(groups)
        large[pick.randrange(4)] = str(pick.randint(256, 999))
        return [(sign.join(groups), True), (sign.join(large), False), (pick.choice((", ", ",")).join(groups), False)]
    if kind == "card":
        sign, wrong = pick.choice((".", "/", "_", "  ", " -")), digits[:-1] + str((int(digits[-1]) + pick.randint(1, 9)) % 10)
        return [(sign.join(re.findall(".{1,4}", d)), d == digits) for d in (digits, wrong)] + [(wrong, False)]
    plain = body[1:]
    local = re.sub(r"^[0-9]{1,3}[ ().-]+", "", plain)
    sign = pick.choice(" -./")
    forms = {plain, re.sub(r"[()]", "", local), sign.join(groups), sign.join(re.findall(r"[0-9]+", local))} - {digits}
    # Digits alone are a phone number only behind a word that says so.
    return [(f, True) for f in sorted(forms) if len(_digits(f)) >= 7] + [(digits, bool(HINTS.search(text[max(0, start - 30):start])))] + [
        (re.sub("#", lambda _: str(pick.randint(0, 9)), number), False) for number in pick.sample(NUMBERS, 3)]


def examples(text: str) -> list[tuple[list[float], bool]]:
    """Features of loose candidates and whether they are personal data."""
    strict, found = strict_spans(text), []

    def apart(span: Span, spans: list[Span]) -> bool:
        return all(span[1] <= s or span[0] >= e for s, e, _ in spans)

    for span in strict:
        before, after = text[max(0, span[0] - 60):span[0]], text[span[1]:span[1] + 60]
        for form, personal in rewritten(text, span):
            changed, start, end = before + form + after, len(before), len(before) + len(form)
            known = strict_spans(changed)
            for c in candidates(changed):
                shared = min(end, c[1]) - max(start, c[0])
                if shared > 0 and apart(c, known):
                    whole = shared >= 0.8 * max(end - start, c[1] - c[0])
                    found.append((features(changed, c), personal and whole and c[2] == span[2]))
    # With a "+", or behind a word like "call", a number may well be personal data that the strict patterns miss.
    found += [(features(text, c), False) for c in candidates(text)
              if apart(c, strict) and text[c[0]] != "+" and not HINTS.search(text[max(0, c[0] - 30):c[0]])]
    return found


@dataclass
class Model:
    trees: BoostedTrees | None
    threshold: float


def fit(docs: DataFrame, text: str = "text", most_docs: int | None = None, precision: float = 0.99) -> Model:
    """Learn from every candidate in all different texts, or in about ``most_docs`` of them if given.

    A third of the candidates is held back to set the threshold. Without both kinds of examples
    the model adds nothing. Spark counts how often each combination of binned features occurs, and
    the trees learn from these counts; where there are too many combinations, bins become wider.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = [(key, number, [int(v) for v in row], personal) for key, value in zip(*(c.to_pylist() for c in rows.columns))
                         for number, (row, personal) in enumerate(examples(value))]
                keys, numbers, values, labels = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(values, pa.list_(pa.int32())),
                                                  pa.array(labels, pa.bool_())], names=["key", "number", "x", "y"])

    key = F.xxhash64(text)
    texts = docs.where(F.col(text) != "").select(key.alias("key"), F.col(text).alias("text"))
    if most_docs is not None:
        different = texts.agg(F.approx_count_distinct("key")).first()[0]
        texts = texts.where(F.pmod("key", F.lit(1 << 30)) < int((1 << 30) * min(1, most_docs / max(1, different))))
    seen = reliable(texts.mapInArrow(run, "key long, number int, x array<int>, y boolean").dropDuplicates(["key", "number"])
                    .select("x", "y", (F.pmod(F.xxhash64("key", "number"), F.lit(3)) == 2).alias("held")))
    shares = [k / (BINS - 1) for k in range(1, BINS)]
    edges = [np.unique(e or [0]) for e in seen.agg(*(F.percentile_approx(F.col("x")[k], shares).alias(f"x{k}") for k in range(FEATURES))).first()]
    counted = reliable(_cells(seen, edges))
    while counted.count() > MOST_CELLS and max(map(len, edges)) > 3:
        edges = [e[1::2] if len(e) > 3 else e for e in edges]
        counted = reliable(_cells(seen, edges))

    cells = counted.orderBy("cell", "y", "held").toArrow()
    labels, held, times = (cells.column(c).to_numpy() for c in ("y", "held", "n"))
    if len(set(labels[~held].tolist())) < 2:
        return Model(None, 1.0)
    binned = np.frombuffer(b"".join(cells.column("cell").to_pylist()), np.uint8).reshape(-1, FEATURES).astype(np.int64)
    trees = BoostedTrees(edges).fit(binned[~held], labels[~held].astype(float), times[~held])
    score, right, times = trees.predict_binned(binned[held]), labels[held] * times[held], times[held]
    order = np.argsort(-score, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(times[order]))
    return Model(trees, max(0.5, float(score[order[good[-1]]])) if len(good) else 1.0)


def _cells(seen: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """How often each combination of bins, label and ``held`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, FEATURES)
            binned = BoostedTrees(edges).bins(rows).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in binned], pa.binary()), batch.column("y"), batch.column("held")],
                                             names=["cell", "y", "held"])

    return seen.mapInArrow(run, "cell binary, y boolean, held boolean").groupBy("cell", "y", "held").agg(F.count("*").alias("n"))


def find_spans(text: str, model: Model) -> list[dict]:
    """Strict spans, and accepted candidates that overlap neither them nor a better candidate."""
    strict = strict_spans(text)
    spans = [{"kind": k, "start": s, "end": e, "strict": True, "score": 1.0} for s, e, k in strict]
    proposed = [c for c in candidates(text) if all(c[1] <= s or c[0] >= e for s, e, _ in strict)] if model.trees else []
    if proposed:
        scores = model.trees.predict(np.array([features(text, c) for c in proposed], float))
        for score, (start, end, kind) in sorted(zip(scores.tolist(), proposed), key=lambda x: (-x[0], x[1])):
            if score >= model.threshold and all(end <= s["start"] or start >= s["end"] for s in spans):
                spans.append({"kind": kind, "start": start, "end": end, "strict": False, "score": score})
    return sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def find(docs: DataFrame, model: Model, text: str = "text", spans: str = "personal_data", redact: bool = False) -> DataFrame:
    """Add the spans of personal data; with ``redact``, also replace them in ``text``.

    Null texts stay null. A column of ``docs`` named like ``spans`` is replaced.
    """
    kept = [c for c in docs.columns if c != spans]
    added = docs.sparkSession.createDataFrame([], f"`{spans}` {SPAN}").schema
    schema = T.StructType([*docs.select(*kept).schema, *added])
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "strict": pa.bool_(), "score": pa.float64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = rows.column(text).to_pylist()
                found = [find_spans(t, model) if t else [] for t in texts]
                columns = dict(zip(kept, rows.columns))
                if redact:
                    columns[text] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, found)], pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(found, kind)], names=[*kept, spans])

    return docs.select(*kept).mapInArrow(run, schema)
