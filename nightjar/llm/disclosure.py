"""Personal data in texts, and the words around it that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Masking them
is not enough where a word stands next to one particular number or address and hardly
anywhere else: whoever reads the word knows what was masked.  Co-occurrence in the
corpus measures this.  With n(t) occurrences of a word t, of which n(t, e) are close to the
value e, the word leaves -log2(n(t, e) / n(t)) bits of doubt about e; a word that leaves
too little is removed with the value.  A rare word has to stand somewhere, so the doubt grows
by the chance that some word as rare as t meets e as often without any relation to it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.words import slices, word_hashes
from nightjar.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a match never starts inside a number, so long ones are read once
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words on either side of a value that count as close to it.
CLOSE_WORDS = 5


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of ``local@domain`` from left to right, found from each @ so that long texts take linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NO_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        # nothing before this @ can belong to a later address
        free = max(free, at + 1)
        at = text.find("@", free)
    return found


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number in ``KINDS``) of all values, by start, then kind."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in _short(m[0])):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _short(address: str) -> list[str]:
    """The parts of an address; one of very many digits is cut, as it is too large anyway."""
    return [part.lstrip("0")[:4] or "0" for part in address.split(".")]


def _close_words(text: str, spans: list[tuple[int, int, int]]):
    """(number of the span, start, end) of the words close to each value."""
    starts = [s[0] for s in spans]
    words = [m.span() for m in _WORD.finditer(text)]
    begins, ends = [a for a, _ in words], [b for _, b in words]
    for n, (start, end, _) in enumerate(spans):
        last, first = bisect_left(begins, start), bisect_right(ends, end)
        before = [(a, min(b, start)) for a, b in words[max(0, last - CLOSE_WORDS) : last]]
        after = [(max(a, end), b) for a, b in words[first : first + CLOSE_WORDS]]
        for a, b in before + after:
            near = bisect_left(starts, b)
            if not any(spans[i][1] > a for i in range(max(0, near - len(KINDS)), near)):
                yield n, a, b


_SPAN = "struct<start:long,end:long,kind:string>"
_FOUND = f"id long, text_key string, spans array<{_SPAN}>, near array<struct<value:long,word:long,start:long,end:long>>"


def _hashed(values: list[str], fold_case: bool = True) -> list[int]:
    """One hash per text, from its words in order."""
    hashes, offsets = word_hashes(pa.array(values, pa.string()), fold_case)
    turn = np.arange(1, len(hashes) + 1, dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * turn)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64).tolist()


def _scan(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            spans, values, words, near = [], [], [], []
            for text in part.column("text").to_pylist():
                own = personal_data(text) if text else []
                spans.append([{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in own])
                close = list(_close_words(text, own)) if own else []
                near.append([{"start": a, "end": b} for _, a, b in close])
                values += [KINDS[own[n][2]] + " " + text[own[n][0] : own[n][1]] for n, _, _ in close]
                words += [text[a:b] for _, a, b in close]
            hashes = zip(_hashed(values), word_hashes(pa.array(words, pa.string()))[0].view(np.int64).tolist())
            for row in near:
                for place in row:
                    place["value"], place["word"] = next(hashes)
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            places = pa.list_(pa.struct([(n, pa.int64()) for n in ("value", "word", "start", "end")]))
            columns = {"id": part.column("id"), "text_key": part.column("text_key")}
            yield pa.record_batch({**columns, "spans": pa.array(spans, kinds), "near": pa.array(near, places)})


def judged_words(texts: DataFrame, near: DataFrame) -> DataFrame:
    """(value, word, doubt): the bits of doubt that each close word leaves about its value.

    ``near`` has one row per text, value and close word.  Occurrences are counted in
    all ``texts``.  Every pair is judged; the doubt is infinite where chance explains it.
    """

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, counts = np.unique(word_hashes(part.column("text"))[0].view(np.int64), return_counts=True)
                yield pa.record_batch({"word": words, "n": counts})

    totals = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = cut_lineage(totals)
    as_rare = cut_lineage(totals.groupBy("n").agg(F.count(F.lit(1)).alias("as_rare")))
    places = as_rare.agg(F.sum(F.col("n") * F.col("as_rare"))).first()[0] or 1

    pairs = near.groupBy("value", "word").agg(
        F.sum("copies").alias("together"), F.count_distinct("text_key").alias("texts")
    )
    close = near.groupBy("value", "text_key", "start").agg(F.first("copies").alias("copies"))
    close = close.groupBy("value").agg((F.sum("copies") / places).alias("close"))
    pairs = pairs.join(totals, "word").where("together <= n").join(as_rare, "n").join(close, "value")
    # Chernoff's bound for n places of which a share falls close to the value; a text counts as one meeting
    share, rest = F.col("texts") / F.col("n"), 1 - F.col("texts") / F.col("n")
    apart = share * F.log(share / F.col("close"))
    apart += F.when(rest > 0, rest * F.log(rest / (1 - F.col("close")))).otherwise(0.0)
    chance = F.when(share > F.col("close"), F.col("as_rare") * F.exp(-F.col("n") * apart)).otherwise(1.0)
    known = F.col("together") / F.col("n") * (1 - chance)
    doubt = F.when(chance < 1, -F.log2(known)).otherwise(float("inf"))
    return pairs.select("value", "word", doubt.alias("doubt"))


def find_personal_data(
    docs: DataFrame,
    max_doubt: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Spans of personal data in every text, and of the words that disclose it.

    Returns one row per input row: its id; ``text_key``, a digest of its text; and ``spans``, an
    array of (start, end, kind) by start, then kind.  Positions are characters, end
    exclusive.  Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``, the last for
    words close to a value that leave at most ``max_doubt`` bits of doubt about it.

    A NULL text counts as empty.  Spans depend on the text only, so equal rows have
    equal spans.  Further columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), text.alias("text"))
    texts = texts.withColumn("text_key", F.md5("text"))
    found = cut_lineage(texts.mapInArrow(_scan, _FOUND))

    # equal texts are looked at once and counted as many
    distinct = found.where(F.size("near") > 0).groupBy("text_key")
    distinct = cut_lineage(distinct.agg(F.count(F.lit(1)).alias("copies"), F.first("near").alias("near")))
    near = distinct.select("text_key", "copies", F.inline("near")).dropDuplicates(["text_key", "value", "word", "start"])
    disclosing = judged_words(texts, near).where(F.col("doubt") <= max_doubt).select("value", "word")
    terms = near.join(disclosing, ["value", "word"]).select("text_key", F.struct("start", "end", F.lit(TERM).alias("kind")).alias("term"))
    terms = terms.groupBy("text_key").agg(F.collect_set("term").alias("terms"))

    order = F.create_map(*(F.lit(x) for i, k in enumerate((*KINDS, TERM)) for x in (k, i)))
    both = F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")))
    keyed = F.transform(both, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("o"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    out = found.drop("near").join(terms, "text_key", "left")
    return out.select(F.col("id").alias(id_column), "text_key", spans.alias("spans"))


def mask_spans(text: str, spans: list) -> str:
    """Replace each span by its kind in angle brackets; of overlapping spans the first one counts."""
    out, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            out += [text[free:start], f"<{kind.upper()}>"]
            free = end
        elif end > free:
            free = end
    return "".join(out) + text[free:]


def masked_documents(docs: DataFrame, found: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with the spans of ``find_personal_data`` replaced by their kinds.

    All columns stay; ``length_column``, if present, is brought up to date.
    """
    spans = found.where(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans"))
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    text = F.col(f"document.`{text_column}`")
    joined = row.withColumn("text_key", F.md5(text)).join(spans, "text_key", "left")

    @F.udf(returnType="string", useArrow=True)
    def mask(text, spans):
        return mask_spans(text, [(s["start"], s["end"], s["kind"]) for s in spans])

    dirty = joined.where("spans IS NOT NULL").withColumn("new", mask(text, F.col("spans")))
    clean = joined.where("spans IS NULL").withColumn("new", text)
    both = clean.unionByName(dirty)
    new = {text_column: F.col("new")}
    if length_column in docs.columns:
        old = F.col(f"document.`{length_column}`")
        new[length_column] = F.when(F.col("spans").isNull(), old).otherwise(F.length("new").cast(docs.schema[length_column].dataType))
    return both.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))
