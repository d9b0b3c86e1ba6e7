"""Text of any kind survives a labelled CSV extract. The texts are made up for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_product
from ledgerlens.sources.export import read_extract, write_extract


def test_line_breaks_quotes_and_blanks_come_back(spark, scratch):
    texts = ["a\nb", "a\rb", "a\r\nb", 'say "x"', "back\\slash", " ", "", None, "tab\t", "a,b", "end\\\"", "\n", "\\N", "NULL", "\\"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, note string")
    write_extract(df, f"{scratch}/out", {"note": "Note"})
    got = read_extract(spark, f"{scratch}/out", df.schema, {"note": "Note"}).orderBy("id").collect()
    assert [r.note for r in got] == texts


@pytest.mark.parametrize("qty,price", [("100000000000000.0001", "0.0001"), ("-99999999999999.9999", "-0.0001"),
                                       ("-3.3333", "2.0007"), ("123456789012345.6789", "-1.2345"), ("0", "5.5")])
def test_products_keep_all_decimals(spark, qty, price):
    df = spark.createDataFrame([(Decimal(qty), Decimal(price))], "q decimal(19,4), p decimal(19,4)")
    assert df.select(exact_product(F.col("q"), F.col("p"))).first()[0] == Decimal(qty) * Decimal(price)
