"""Tests for parsing raw lines and computing the three totals. Malformed lines are synthetic."""

from itertools import product

import pytest

from tests.awkward import HEADER
from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tillroll.operators import outcomes, parsing, totals

pytestmark = concurrent

# Each case holds the input lines, then the expected country revenue, product and customer rankings.
CASES = {
    "returns reduce revenue and count as activity": (
        ["C1,S,MUG,-2,d,1.5,7,UK", "C1,S,JUG,2,d,1.5,7,FR"],
        [("UK", -3.0), ("FR", 3.0)],
        [("JUG", 2)],
        [("7", 2)],
    ),
    "zero and negative totals stay": (
        ["1,S,JUG,0,d,1.5,7,UK", "1,S,MUG,2,d,-1.5,7,FR"],
        [("UK", 0.0), ("FR", -3.0)],
        [("MUG", 2)],
        [("7", 2)],
    ),
    "repeated lines count": (
        ["1,S,MUG,2,d,1.5,7,UK"] * 2,
        [("UK", 6.0)],
        [("MUG", 4)],
        [("7", 2)],
    ),
    "keys are exact text": (
        ["1,S,mug,1,d,1,7.0,uk", "1,S,MUG,1,d,1,7,UK"],
        [("UK", 1.0), ("uk", 1.0)],
        [("MUG", 1), ("mug", 1)],
        [("7", 1), ("7.0", 1)],
    ),
    "units must be 32-bit integers": (
        [
            "1,S,MUG,2.5,d,1.5,7,UK",
            "1,S,MUG,2.0,d,1.5,7,UK",
            "1,S,MUG,2147483648,d,1,7,FR",
        ],
        [("UK", 6.75), ("FR", 2147483648.0)],
        [],
        [("7", 3)],
    ),
    "a bad number costs only the report that needs it": (
        ["1,S,JUG,abc,d,1.5,7,UK", "1,S,MUG,2,d,,7,UK", '1,S,CUP,"2",d,1.5,7,UK'],
        [],
        [("MUG", 2)],
        [("7", 3)],
    ),
    "short lines and headers are dropped": (
        [
            "",
            ",,,,,,,",
            "1,S,MUG,2,d,1.5,7",
            "1,S,MUG,2,d,1.5,7,",
            "InvoiceNo9,S,MUG,2,d,1.5,7,UK",
        ],
        [],
        [],
        [],
    ),
    "a blank country is still a field": (
        ["1,S,MUG,2,d,1.5,7, "],
        [],
        [("MUG", 2)],
        [("7", 1)],
    ),
    "a ninth field is ignored": (
        ["1,S,MUG,2,d,1.5,7,,x", "1,S,MUG,2,d,1.5,7,UK,x"],
        [("UK", 3.0)],
        [("MUG", 4)],
        [("7", 2)],
    ),
    "a quoted header becomes a customer": (
        [HEADER.replace("InvoiceNo", '"InvoiceNo"')],
        [],
        [],
        [("CustomerID", 1)],
    ),
    "a stray quote fuses fields and a comma shifts them": (
        ['1,S,FRAME 7" OAK,2,d,1.5,7,UK', "1,S,MUG, RED,2,d,1.5,7,UK"],
        [],
        [],
        [("1.5", 1)],
    ),
    "only a description's outer quotes go": (
        ['1,S,"FRAME 7"" OAK",2,d,1.5,"","UK"'],
        [('"UK"', 3.0)],
        [('FRAME 7"" OAK', 2)],
        [('""', 1)],
    ),
    "padding is trimmed": (
        ["1,S,\t MUG ,\t2 ,d, 1.5 , 7\t, UK\x01"],
        [("UK", 3.0)],
        [("MUG", 2)],
        [("7", 1)],
    ),
    "padding inside quotes makes a total of its own": (
        [
            '1,S,"MUG ",3,d,1,7,UK',
            "1,S,MUG,2,d,1,7,UK",
            '1,S,"",2,d,1,7,UK',
            '1,S," ",2,d,1,7,UK',
        ],
        [("UK", 9.0)],
        [("MUG", 3), ("MUG", 2)],
        [("7", 4)],
    ),
    "a tab in a key stays and totals pass 32 bits": (
        ["1,S,RED\tMUG,2147483647,d,0,7,UK", "1,S,RED\tMUG,1,d,0,7,UK"],
        [("UK", 0.0)],
        [("RED\tMUG", 2**31)],
        [("7", 2)],
    ),
    "NaN carries into a total but inf is no number": (
        [
            "1,S,MUG,2,d,NaN,7,UK",
            "1,S,MUG,2,d,1,7,UK",
            "1,S,MUG,2,d,inf,7,FR",
            "1,S,MUG,+2,d,1e1,,FR",
        ],
        [("UK", float("nan")), ("FR", 20.0)],
        [("MUG", 8)],
        [("7", 3)],
    ),
}


def create_raw_lines_df(spark, raw_lines):
    return create_df(spark, [(text,) for text in raw_lines], "line_text string")


@pytest.mark.parametrize("case", CASES)
def test_each_report_applies_its_own_validation_rules(spark, case):
    raw_lines, revenue, products, customers = CASES[case]
    lines = parsing.parse_lines(create_raw_lines_df(spark, raw_lines))
    assert_same_rows(totals.country_revenue(lines).drop("line_count"), revenue)
    assert_same_rows(totals.trim_display_keys(totals.product_units(lines)), products)
    assert_same_rows(totals.customer_lines(lines), customers)


def test_single_pass_totals_match_separate_aggregations(spark):
    raw_df = create_raw_lines_df(
        spark, [text for raw_lines, *_ in CASES.values() for text in raw_lines]
    )
    for total_fn, result in outcomes.compute_all_totals(raw_df).items():
        assert_same_rows(
            result,
            collect_rows(
                totals.compute_total_from_raw(total_fn, raw_df).select(result.columns)
            ),
        )


def split_by_counting_quotes(text: str) -> list[str]:
    fields = [""]
    for i, character in enumerate(text):
        if character == "," and text.count('"', i) % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    while len(fields) > 1 and not fields[-1]:
        fields.pop()
    return fields


def test_field_splitting_matches_reference_for_all_short_lines(spark):
    raw_lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    actual = dict(
        collect_rows(parsing.split_quoted_fields(create_raw_lines_df(spark, raw_lines)))
    )
    assert actual == {text: split_by_counting_quotes(text) for text in raw_lines}


def test_long_description_is_not_truncated(spark):
    description = 'a, ""b"" ' * 50_000
    lines = parsing.parse_lines(
        create_raw_lines_df(spark, [f'1,S,"{description}",2,d,1.5,7,UK'])
    )
    assert collect_rows(lines) == [("1", "S", description, 2.0, 2, "d", 1.5, "7", "UK")]
