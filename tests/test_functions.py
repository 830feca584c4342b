from __future__ import annotations

from decimal import Decimal

from bursar.functions.money import percent, format_rupees
from bursar.functions.text import fold_text
from tests.tables import create_df, collect_values


def test_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = [
        ("201.00", "20000.00", "1.01"),
        ("-201.00", "20000.00", "-1.01"),
        ("2009999999999999.99", "200000000000000000.00", "1.00"),
        ("0.00", "0.00", None),
    ]
    rows = [
        (n, Decimal(part), Decimal(whole)) for n, (part, whole, _) in enumerate(cases)
    ]
    df = create_df(spark, rows, "n bigint, part decimal(20,2), whole decimal(20,2)")
    result_df = df.withColumn("pct", percent("part", "whole", 18, 2).cast("string"))
    assert collect_values(result_df, "pct") == [expected for *_, expected in cases]


def test_format_rupees_rounds_half_to_even(spark):
    rows = [(Decimal(amount),) for amount in ("0.50", "1.50", "1234566.50")]
    df = create_df(spark, rows, "amount decimal(10,2)").withColumn(
        "text", format_rupees("amount", "Rs.")
    )
    assert collect_values(df, "text") == ["Rs.0", "Rs.2", "Rs.1,234,566"]


def test_fold_text_normalizes_only_case_and_accents(spark):
    cases = {
        "RÉ-1 ": "re-1 ",
        "Re\N{COMBINING ACUTE ACCENT}": "re",
        "İÑỄ": "ine",
        "ΟΔΌΣ": "οδοσ",
        "a\N{NO-BREAK SPACE}\t学": "a\N{NO-BREAK SPACE}\t学",
        "Łukasz Søren Đ1 Ǿ": "lukasz soren d1 o",
        "كَتَبَ": "كتب",
        "\N{ARABIC LETTER ALEF WITH MADDA ABOVE} ا\N{ARABIC MADDAH ABOVE}": "ا ا",
        "שָׁלוֹם": "שלום",
        "कुल क्ल กุ": "कुल क्ल กุ",
        "": "",
        None: None,
    }
    df = create_df(spark, list(enumerate(cases)), "n bigint, text string")
    assert collect_values(df.withColumn("key", fold_text("text")), "key") == list(
        cases.values()
    )
