"""Tests of edit distance matching against an all-pairs comparison. All typos are synthetic."""

import random
from itertools import combinations

from tests.helpers import assert_same_rows, create_df, line
from tillroll.operators import edit_distance
from tillroll.plans.quality.spelling import find_description_typos


def distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        prev_row = row
    return prev_row[-1]


def variants(base_texts: list[str], count: int, alphabet: str) -> list[str]:
    rng = random.Random(3)
    texts = set(base_texts)
    while len(texts) < count:
        text = rng.choice(base_texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def assert_finds_every_pair(spark, texts: list[str]) -> None:
    pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2
    ]
    actual = edit_distance.find_similar_pairs(
        create_df(spark, zip(texts), "text string"), "text"
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= 2])


def test_finds_edits_at_any_position_in_unicode_text(spark):
    base_texts = [
        "",
        "abc",
        "RED ENAMEL MUG",
        "aaaaaaaaaaaaa",
        "CRÈME \U0001f381 JUG \uff21 LARGE",
    ]
    assert_finds_every_pair(spark, variants(base_texts, 400, "abÉ\U0001f381"))


def test_skewed_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "CROWDED_TEXTS", 1)
    monkeypatch.setattr(edit_distance, "CROWDED_CHARACTERS", 0)
    typos = variants(["GIFT VOUCHER NO 0011", "0011 VOUCHER"], 200, "01")
    numbers = variants(["0000", "0\U0001f3811"], 100, "01\U0001f381")
    assert_finds_every_pair(
        spark, typos + [f"ÉCRU TAG 00{n}00 OF THE SET" for n in numbers]
    )


def test_compares_long_descriptions_in_full_and_skips_short_ones(spark):
    long_text = "".join(random.Random(4).choices("abc ", k=6000))
    near_match = f"x{long_text[1:]}y"
    non_match = f"z{long_text[:3000]}z{long_text[3000:]}z"
    descriptions = [
        long_text,
        long_text,
        near_match,
        non_match,
        "SHORT ONE",
        "SHORT ONES",
        None,
    ]
    lines = create_df(
        spark, [line(description=text) for text in descriptions], "invoice_lines"
    )
    assert_same_rows(find_description_typos(lines), [(long_text, near_match, 2, 2, 1)])
