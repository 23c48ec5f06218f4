"""Spelling variants, toxicity and conversation repair against brute force. All words, insults and talks are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import product

import pytest

from civitas.llm.conversations import NEXT, WANTED, cheapest_edits, repair_conversations
from civitas.llm.spelling import spelling_variants
from civitas.llm.toxicity import Lexicon, fit_toxicity, is_quoted, score_toxicity

DOCUMENTS = "doc_id long, text string, score string, word string, n int, label int"


def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "x", "y", 1, None) for i, text in texts], DOCUMENTS)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(3)
    stems = ["palavra", "cidade", "ésprit", "banana", "abcde"]
    counts: dict[str, int] = dict.fromkeys(stems, 40)
    for _ in range(150):
        word = list(rng.choice([w for w in counts if len(w) > 4]))
        spot = rng.randrange(len(word))
        word[spot : spot + rng.randint(0, 1)] = rng.choice(["", "a", "é", "b"])
        counts.setdefault("".join(word), rng.randint(1, 20))
    texts = [(i, f"{w.capitalize() if w[0] < 'z' else w} " * n) for i, (w, n) in enumerate(counts.items())]
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    expected = {}
    for word, n in known.items():
        near = [w for w in known if one_edit(w, word)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        form = best if best and known[best] >= 2 * n else None
        expected[word] = [form, n, len(near), known.get(form)]
    for word in known:
        root = word
        while expected[root][0]:
            root = expected[root][0]
        expected[word].append(root)
    found = spelling_variants(documents(spark, [*texts, (None, None), (1, ""), (1, "ab ab ab")])).collect()
    assert {r["word"]: [r["form"], r["n"], r["n_near"], r["form_n"], r["root"]] for r in found} == expected
    assert len(found) == len(expected)


def test_no_documents_have_no_variants(spark):
    assert spelling_variants(documents(spark, [])).collect() == []


def test_the_automaton_accepts_words_one_edit_from_a_term():
    lexicon = Lexicon({"grump$": 2.0, "clumps$": 1.0, "zorgle": 3.0, "snit$": 1.5}, frozenset({"trump"}))
    near = {"grump": 2.0, "clumps": 1.0}
    for word in {"".join(w) for n in (4, 5) for w in product("grumpcl", repeat=n)} | {"grumpy", "ggrump", "clump", "lumps"}:
        whole = lexicon.terms.get(f"{word}$", 0.0)
        misspelled = 0.0 if word in lexicon.innocent else max((w for t, w in near.items() if one_edit(t, word)), default=0.0)
        assert lexicon.find(word)[0] == (whole or misspelled), word
    assert lexicon.find("zorgleheit") == (3.0, False)
    assert lexicon.find("zorgl")[0] == lexicon.find("snot")[0] == lexicon.find("trump")[0] == 0


def test_quotations_are_told_from_plain_words():
    text = 'They said "you grump" and left. You grump, "he" said.'
    first, second = text.index("grump"), text.rindex("grump")
    assert is_quoted(text, first, first + 5) and not is_quoted(text, second, second + 5)


@pytest.fixture(scope="module")
def talk():
    """Documents of harmless filler, a third of them with insults."""
    rng = random.Random(5)
    filler = ["table", "river", "window", "garden", "yellow", "street", "morning", "paper", "stone", "cloud"]
    rows = []
    for i in range(600):
        words = rng.choices(filler, k=30)
        if i % 3 == 0:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(30), rng.choice(["grumpface", "dimwitty", f"zorgle{rng.choice(filler)}"]))
        rows.append((i, " ".join(words)))
    return rows


def test_toxic_documents_are_found_also_when_misspelled(spark, talk):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = fit_toxicity(documents(spark, talk), labels)
    odd = [(700, "the grunpface and a dimwity by the river"), (701, None), (702, ""), (703, "river " * 300_000 + "dimwitty grumpface"), (704, "!"), (None, "stone")]
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(documents(spark, [*talk, *odd, (5, "cloud")]), model).collect()}
    held_out = [(scores[i] >= 0.7) == (i % 3 == 0) for i in range(400, 600)]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert scores[700] > 0.7 and scores[703] > 0.7
    assert max(scores[i] for i in (701, 702, 704, None)) < 0.3


def test_toxicity_without_labels_or_documents(spark, talk):
    nothing = spark.createDataFrame([], "doc_id long, label int")
    model = fit_toxicity(documents(spark, talk[:3]), nothing)
    assert [r["score"] for r in score_toxicity(documents(spark, talk[:1]), model).collect()] == [0.5]
    assert score_toxicity(documents(spark, []), model).collect() == []


def cheapest_first(roles: str, faults: str) -> tuple[int, str]:
    """The same answer by uniform-cost search."""
    queue, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, turn, state = heapq.heappop(queue)
        if turn == len(roles) and state in (0, 3):
            return cost, audit
        if (turn, state) in done:
            continue
        done.add((turn, state))
        heapq.heappush(queue, (cost + 5, audit + "I", turn, NEXT[state, WANTED[state]]))
        if turn < len(roles):
            heapq.heappush(queue, (cost + 2, audit + "D", turn + 1, state))
            keep = cost + 5 * (faults[turn] == "t")
            if faults[turn] != "b":
                heapq.heappush(queue, (keep + 1, audit + "R", turn + 1, NEXT[state, WANTED[state]]))
                if (state, roles[turn]) in NEXT:
                    heapq.heappush(queue, (keep, audit + "K", turn + 1, NEXT[state, roles[turn]]))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(7)
    for length in [*range(8)] * 150 + [300]:
        roles = "".join(rng.choices("suuaa ", k=length))
        faults = "".join(rng.choices("gggbt", k=length))
        assert cheapest_edits(roles, faults) == cheapest_first(roles, faults)


def test_conversations_by_hand(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And now?"), (1, 6, "user", "Fine."),
        (2, None, None, None), (2, None, "user", "cut"),
        (None, 3, "user", "Hi."), (2**60 + 1, 3, "user", "Ask?"), (2**60 + 1, 4, "assistant", "Told."),
    ]
    turns = spark.createDataFrame([(*row, "z", 9) for row in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    whole = "system:Be brief.\nuser:Hi!\nassistant:Hello.\nuser:And now?\nassistant:Fine."
    assert found[1] == (2, 0, 1, 0, 2, 3, "KKKDKR", digest(whole))
    assert found[2] == (0, 1, 0, 1, 1, 4, "DD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", digest(""))
    assert found[2**60 + 1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Ask?\nassistant:Told."))
    assert repair_conversations(turns.limit(0)).collect() == []
