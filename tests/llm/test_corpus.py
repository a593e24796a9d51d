"""Mixing, packing, personal data, chat and scores on made-up rows."""

import os
import re
import time
from collections import defaultdict

import numpy as np
import pytest

from nightjar.llm.chat import chat_transcripts
from nightjar.llm.disclosure import find_personal_data, mask_spans, masked_documents, personal_data
from nightjar.llm.mixing import cyclic_weights, mix_sources, mixed_documents
from nightjar.llm.packing import PackingPlan, pack_documents
from nightjar.llm.quality import score_quality
from nightjar.llm.toxicity import CharacterModel, Reader, _logistic, restore, score_toxicity

DOCS = "doc_id long, text string, source string, taken int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 1) for i, (t, s) in enumerate(rows)], DOCS)


def test_mix_meets_its_targets(spark):
    rows = [("w " * (i % 37), "abc"[i % 3] if i % 7 else None) for i in range(300)] + [(None, "a"), ("", "d"), ("x " * 9000, "b")]
    docs = _docs(spark, rows)
    mixed = mix_sources(docs, cyclic_weights(docs, (3, 1, 2)))
    found = mixed.select("document.source", "size", "source_size", "target", "taken").collect()
    taken, total = defaultdict(int), sum(r["size"] for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 1 and t <= 2 * size for s, (t, size) in targets.items())
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    written = mixed_documents(mixed)
    assert written.columns == docs.columns
    assert sum(len(r.text.split()) for r in written.collect()) == sum(taken.values())


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "a  b", "Some words. And more\nwords", "odd  blanks \t", "<|endoftext|> x", "word " * 300, "é" * 500]
    out = pack_documents(_docs(spark, [(t, "s") for t in texts]), length=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(out, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(parts[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        parts[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert np.frombuffer(parts[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_a_plan_is_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(1).lognormal(5.5, 1.2, 200_000).astype(int) + 1
    counts = np.bincount(np.minimum(lengths, 2048), minlength=2049)
    assert PackingPlan(counts).sequences <= 1.001 * (counts * np.arange(2049)).sum() / 2048


def test_personal_data_patterns():
    # all of these values are made up for the test
    text = "a.b@x-y.com, @no, c@d 10.0.0.255 1.2.3.256 card 4111 1111-1111 1111 and +1 (743) 555-3824."
    found = [(text[a:b], k) for a, b, k in personal_data(text)]
    assert found == [("a.b@x-y.com", 0), ("10.0.0.255", 1), ("4111 1111-1111 1111", 2), ("+1 (743) 555-3824", 3)]
    assert mask_spans("ab cd", [(0, 2, "ip"), (1, 2, "card")]) == "<IP> cd"


def test_a_word_that_gives_a_number_away_is_found(spark):
    # made up for the test: one nickname stands only beside one address
    rows = [(f"note {i} from zorblax z@made.up today {i * 7}", "s") for i in range(9)]
    rows += [(f"note {i} from someone else today", "s") for i in range(50)] + [(None, "s"), ("", None)]
    docs = _docs(spark, rows)
    found = find_personal_data(docs)
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert [rows[3][0][s.start : s.end] for s in spans[3]] == ["zorblax", "z@made.up"]
    assert not spans[20] and not spans[59]
    masked = {r.doc_id: r.text for r in masked_documents(docs, found).collect()}
    assert masked[3] == "note 3 from <TERM> <EMAIL> today 21" and masked[59] is None and len(masked) == len(rows)


@pytest.mark.parametrize("meetings", [1, 2, 4])
def test_a_word_seen_few_times_beside_one_number_is_found(spark, meetings):
    # made up for the test: a nickname that stands only beside one number, among common words
    common = "we met there again and then went home by the old road"
    rows = [(f"{common} {'again ' * i} call zorblax +1 555 010 9999 {common}", "s") for i in range(meetings)]
    rows += [(f"{common} call +1 555 010 {1000 + i} {common}", "s") for i in range(40)] + [(common, "s")] * 200
    spans = {r.doc_id: r.spans for r in find_personal_data(_docs(spark, rows)).collect()}
    for i in range(meetings):
        assert [rows[i][0][s.start : s.end] for s in spans[i]] == ["zorblax", "+1 555 010 9999"]
    assert all(len(spans[i]) == 1 for i in range(meetings, meetings + 40))


def test_only_the_longest_snapshot_is_rendered(spark):
    # made-up chat turns
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(c, t, *talk[t], 0) for c, n in ((1, 2), (2, 4), (3, 4)) for t in range(n)] + [(4, 0, "user", "hi"[::-1], 0), (2, 0, *talk[0], 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    found = {r.conv_id: r for r in chat_transcripts(turns).collect()}
    assert set(found) == {2, 4} and found[2].n_turns == 4
    assert found[2].text.startswith("<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n")


def test_disguised_words_are_restored(spark):
    texts = ["you idiot", "an idiot said it", "what an idiot", "it is a list of trash"] * 5
    logs = CharacterModel(_docs(spark, [(t, "s") for t in texts]).select("text")).logs
    for disguised in ("1d10t", "i d i o t", "idiooot", "id!ot"):
        assert restore(disguised, logs) == "idiot"
    # long disguises, made up for the test
    read = Reader(logs)
    for before in range(6):
        assert "idiot" in read(" ".join("trash" * before + "idiot" + "trash" * 3))
    assert "idiot" in read("idi" + "o" * 90 + "t")
    assert "idiot" in read("it-is-a-list-of-trash-it-is-a-list-of-trash-1d10t")


@pytest.mark.parametrize("score, column", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_tell_held_out_documents_apart(spark, score, column):
    draw = np.random.default_rng(2)
    words = [f"{a}{b}" for a in "bdfglm" for b in ("ana", "eno", "iru", "oso")]
    rows = []
    for i in range(400):
        text = list(draw.choice(words, 30))
        if i % 4 == 0:
            text[::5] = ["scum" if i % 8 else "idiot"] * 6
        rows.append((" ".join(text), "s"))
    docs = _docs(spark, [*rows, (None, "s"), ("", "s")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], f"doc_id long, {column} int")
    scores = {r.doc_id: r.score for r in score(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(200, 400, 4)) > max(scores[i] for i in range(201, 400, 4))
    plain = score(docs, labels.where("false")).select("score").distinct().collect()
    assert [r.score for r in plain] == [0.5]


def test_the_fit_holds_when_classes_are_almost_apart():
    toxic = np.arange(5000) % 10 == 0
    totals = np.where(toxic, 57.0, 0.0) + np.where(np.arange(5000) % 40 == 1, 30.0, 0.0)
    totals[:100:10] = 0
    slope, offset = _logistic(totals, toxic.astype(float))
    assert offset < -2 and slope * 57 + offset > 2


#: The kinds of personal data as plain patterns, with what a match must hold besides.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plainly_found(text):
    def holds(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(m.start(), n, m.end()) for n, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(k, m[0])]
    return [(a, b, n) for a, n, b in sorted(found)]


def test_personal_data_equals_the_plain_patterns():
    rng = np.random.default_rng(11)
    signs = list("0123456789" * 3 + "....@@+  -()ab%_\n")
    parts = ["1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-9999", "me@example.com", "255.255.255.256"]  # made-up values
    for _ in range(20_000):
        text = "".join(rng.choice(signs, rng.integers(0, 40)))
        text = text + str(rng.choice(parts)) + "".join(rng.choice(signs, 5))
        assert personal_data(text) == _plainly_found(text), text


def test_long_numbers_take_linear_time():
    begin = time.perf_counter()
    assert personal_data("7" * 1_000_000 + " a@" + "b" * 1_000_000) == []
    assert time.perf_counter() - begin < 5


def test_many_rare_insults_are_learned(spark):
    """Each made-up insult stands in under two in a hundred of the toxic documents."""
    rng = np.random.default_rng(2)

    def text(i, toxic):
        words = [f"word{n}" for n in rng.integers(0, 400, 40)]
        insult = "insult" + "".join(chr(97 + n) for n in divmod(i % 64, 8))
        return " ".join([*words, insult] if toxic else words)

    rows = [(i, text(i // 4, i % 4 == 0), int(i % 4 == 0)) for i in range(3200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(table.select("doc_id", "text"), table.where("doc_id < 2400")).collect()}
    held = [(scores[i], toxic) for i, _, toxic in rows if i >= 2400]
    assert sum(score >= 0.3 for score, toxic in held if toxic) >= 190
    assert sum(score >= 0.3 for score, toxic in held if not toxic) <= 12
