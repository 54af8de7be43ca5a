"""Similar documents against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from propspark.llm import similarity


def shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return {(text or "").strip()} - {""}
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(pairs):
    """(id, class id, number of links) of every row."""
    sets = [shingles(t) for _, t in pairs]
    similar = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)]
               for i, a in enumerate(sets)]
    low = [i for i, _ in pairs]
    for _ in pairs:
        new = [min([low[i], *(low[j] for j in linked)]) for i, linked in enumerate(similar)]
        if new == low:
            break
        low = new
    return sorted((i, low[k], len(similar[k])) for k, (i, _) in enumerate(pairs))


def near_copies(texts, n, seed):
    """Copies of texts with a few words changed, so that some stay above the threshold."""
    draw = random.Random(seed)
    out = []
    for text in texts:
        for _ in range(n):
            words = text.split()
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out


def test_equal_to_brute_force(documents, prose, odd_texts):
    base = prose(40, (60, 160), seed=11)
    texts = odd_texts + base + near_copies(base, 4, 12) + ["Alone, here!", "alone here"]
    pairs = list(enumerate(texts, 1))
    found = similarity.similar_documents(documents(pairs)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == brute_force(pairs)


def test_groups_larger_than_a_block(documents, prose):
    base = prose(1, (150, 150), seed=13)
    words = base[0].split()
    copies = [" ".join([*words[:-1], f"last{i}"]) for i in range(1100)] + base * 300
    found = similarity.similar_documents(documents(copies)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(1, 1399)}


def test_repeated_and_missing_ids(documents, prose):
    a, b = prose(2, (30, 40), seed=14)
    found = similarity.similar_documents(documents([(7, a), (7, a), (7, b), (None, b), (None, None)])).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in found), key=str) == sorted(
        [(7, 7, 1), (7, 7, 1), (7, 7, 1), (None, 7, 1), (None, None, 0)], key=str)
    assert len({r.group for r in found}) == 3


def test_empty_table(documents):
    assert similarity.similar_documents(documents(["x"]).where("false")).count() == 0


def test_prefix_shortens_until_the_recall_is_met():
    for trees in (4, 16, 64):
        n = similarity.prefix_length(0.8, trees, 0.99)
        assert n == 1 or 1 - (1 - 0.8**n) ** trees >= 0.99
        assert n == 12 or 1 - (1 - 0.8 ** (n + 1)) ** trees < 0.99
