"""Repeated lines against a comparison of all pairs, over made-up texts."""

from __future__ import annotations

import random

from assaylake.llm.lines import without_repeated_lines


def _one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: dict[int, str | None]) -> dict[int, str | None]:
    first: dict[tuple[str, ...], tuple[int, int]] = {}
    lines = [(doc, n, tuple(line.split())) for doc, text in sorted(texts.items()) if text is not None for n, line in enumerate(text.split("\n"))]
    for doc, n, words in lines:
        first.setdefault(words, (doc, n))
    near = {a for a, at in first.items() for b, before in first.items() if before < at and min(len(a), len(b)) >= 5 and _one_edit(list(a), list(b))}
    gone = {(doc, n) for doc, n, words in lines if words and (words in near or first[words] != (doc, n))}
    return {doc: text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (doc, n) not in gone) for doc, text in texts.items()}


def test_lines_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    base = [[rng.choice("abcdef") for _ in range(n)] for n in (4, 5, 5, 6, 7, 8, 12, 13, 40, 41, 700)]
    texts: dict[int, str | None] = {900: None, 901: "", 902: "\n \n"}
    for doc in range(120):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = list(rng.choice(base))
            for _ in range(rng.choice((0, 0, 1, 1, 2))):
                at = rng.randrange(len(words))
                rng.choice((lambda: words.pop(at), lambda: words.insert(at, "x"), lambda: words.__setitem__(at, "y")))()
            lines.append(rng.choice((" ", "  ", "\t")).join(words))
        texts[doc] = "\n".join(lines)
    docs = spark.createDataFrame([(d, t, "kept") for d, t in texts.items()], "doc_id long, text string, _lines string").repartition(4)
    found = without_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == _expected(texts)
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_long_lines_take_time_in_proportion(spark):
    words = [f"w{i % 997}" for i in range(60_000)]
    texts = [" ".join(words), " ".join(words[:30_000] + ["other"] + words[30_000:]), " ".join(words[:-2])]
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.lines_removed for r in found.collect()} == {0: 0, 1: 1, 2: 0}
