"""Conversation repair, the tree of shared beginnings and learned quality rules, against slow plain versions.

All conversations and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from advertflow.llm import conversation_repair, conversation_trie, outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, fault string, key string, head string"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], TURNS)


def in_order(rows):
    """Conversations as lists of (turn, role, text), ordered as the operators order them."""
    found = defaultdict(list)
    for c, t, role, text in rows:
        found[c].append((t, role or "", text or ""))
    return {c: sorted(v, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, v in found.items()}


def cheapest(conversation):
    """Faults, and the first of the cheapest repairs, by trying every edit at every turn."""
    seen, faults = set(), []
    for _, role, text in conversation:
        shown = "".join(WORD.findall(text))
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at, last, inserted):
        options = [(0, "", ())] if at == len(conversation) and last in ("", "a") else []
        for name in ("user", "assistant"):
            if inserted < 2 and name[0] in may_follow[last]:
                options += [(c + 2, "I" + a, ((name, ""), *out)) for c, a, out in best(at, name[0], inserted + 1)]
        if at < len(conversation):
            _, role, text = conversation[at]
            options += [(c + 3, "D" + a, out) for c, a, out in best(at + 1, last, 0)]
            if faults[at] in (None, "truncated"):
                for name in {role, "user", "assistant"}:
                    if name and name[0] in may_follow[last]:
                        cost, letter = (0, "K") if name == role else (2, "R")
                        options += [(c + cost + (faults[at] is not None), letter + a, ((name, text), *out)) for c, a, out in best(at + 1, name[0], 0)]
        return [min(options)] if options else []

    (cost, audit, out), = best(0, "", 0)
    return faults, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    rng, rows = random.Random(3), []
    for c in range(150):
        for t in range(rng.randrange(1, 7)):
            row = (c, rng.choice([t, t, t, t + 3, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(["Yes.", "No?", "why not", " ", "", None, "Well!  \n"]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append((None, 1, "user", "Hello."))
    edits = conversation_repair.repair_turns(turns(spark, rows))
    found = {r.conv_id: r for r in conversation_repair.repair_report(edits).collect()}
    expected = in_order(rows)
    assert set(found) == set(expected)
    for c, conversation in expected.items():
        faults, cost, audit, digest = cheapest(conversation)
        numbers = {t for t, _, _ in conversation if t is not None}
        r = found[c]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = zip(conversation, conversation[1:])
        assert r.illegal == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in pairs)


def test_repaired_turns_keep_their_texts(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, 0, "assistant", long), (1, 1, "user", "Thanks."), (1, 2, "assistant", "Sure.")]
    found = conversation_repair.repair_turns(turns(spark, rows)).collect()
    assert [(r.edit, r.old_role, r.role, r.text) for r in found] == [
        ("I", None, "user", ""),
        ("K", "assistant", "assistant", long),
        ("K", "user", "user", "Thanks."),
        ("K", "assistant", "assistant", "Sure."),
    ]


def test_long_conversations_are_repaired_in_linear_time():
    edits = conversation_repair.lightest_repair(["t"] * 20_001, [None] * 20_001)
    assert [e for e, _, _ in edits] == ["D"] + ["R"] * 20_000 and sum(c for _, _, c in edits) == 40_003


def tree(conversations):
    """All nodes by plain dictionaries."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, s in conversations.items():
        ends[s].append(c)
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
            if d:
                below[s[: d - 1]].add(s[:d])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in below[p]) or 1
        saved[p] = sum(saved[k] for k in below[p]) + (len(members[p]) - 1) * (len(WORD.findall(p[-1][1])) if p else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p], digest(ends[p])) for p, m in members.items()}


@pytest.mark.parametrize("limit", [1, 12, 10**6])
def test_tree_of_shared_beginnings(spark, limit):
    rng, rows = random.Random(limit), []
    shared = [("user", f"shared {i}") for i in range(6)]
    for c in range(120):
        said = [("user", "hi"), ("assistant", None)] * 2 if c % 3 == 0 else shared[: rng.randrange(7)] + [(rng.choice(["user", None]), rng.choice("ab ")) for _ in range(rng.randrange(4))]
        rows += [(c * 1000, t or None, role, text) for t, (role, text) in enumerate(said)]
    rows += [(5, 1, "user", "shared 0")] * 2
    conversations = {c: tuple((role, text) for _, role, text in v) for c, v in in_order(rows).items()}
    conversations[7] = ()
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_trie(turns(spark, rows + [(None, 0, "user", "nobody's")]), ids, limit).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == tree(conversations)


def test_text_counts_match_plain_counting():
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b c d e", "A b c d e a b c d e", "x x x x x x x", "é # ü\n# \n# \n\n\nA\na", " ".join(rng.choices("abc", k=3000))]
    for text, found in zip(texts, outliers.text_counts(pa.array(texts)).tolist()):
        text = text or ""
        said, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = defaultdict(list)
        for i in range(len(said) - 4):
            windows[tuple(said[i : i + 5])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        assert found == [len(said), sum(map(len, said)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_core_estimate_ignores_a_cluster_of_outliers():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, [0.3, 0.5, 0.4, 0.6], (4000, 4)), rng.normal(4, 0.1, (900, 4))])
    centre, spread = outliers.core_estimate(np.ones(len(x)), x, np.einsum("ij,ik->ijk", x, x), np.zeros(4), np.eye(4))
    # Three quarters of all are 92 % of the good ones here, which spread up to a fifth wider than the correction expects.
    assert np.allclose(centre, 0, atol=0.05) and np.allclose(np.sqrt(np.diag(spread)), [0.3, 0.5, 0.4, 0.6], rtol=0.2)


def test_unlike_documents_are_rejected(spark):
    rng, names = random.Random(2), ["river", "stone", "garden", "window", "paper", "light", "morning", "winter", "table", "music", "letter", "road"]
    plain = lambda: " ".join(rng.choices(names, k=rng.randrange(40, 200)))
    texts = [plain() for _ in range(200)] + [plain().replace(" ", "### ") for _ in range(20)] + ["same words over and over again here now " * 20, "too short", "", None]
    sources = [None if i % 5 == 0 else f"s{i % 3}" for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, None, s, "clash", 1) for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, lang string, source string, cell string, n int")
    found = {r.doc_id: r for r in outliers.judge_documents(docs).collect()}
    assert len(found) == len(texts) and all(found[i].kept == (i < 200) for i in found)
    assert [found[i].base_failed for i in range(198, len(texts))] == [False] * 22 + [True] * 4


def test_empty_tables(spark):
    none = turns(spark, [])
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (conversation_repair.repair_report(conversation_repair.repair_turns(none)), conversation_trie.prefix_trie(none), outliers.judge_documents(docs)):
        assert result.count() == 0
