"""Edge rows of every cleansing rule, under both rule presets. All inputs are made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.functions import cleanse as C
from layercake.plans import silver as S
from layercake.schemas import BRONZE, SALES_COLUMNS

D = dt.date
TS = dt.datetime


def test_amount_and_price_repair(spark):
    cases = [
        # (sales, qty, price) -> (sales, qty, price)
        ((20, 2, 10), (20, 2, 10)),
        ((None, 2, 10), (20, 2, 10)),
        ((-20, 2, 10), (20, 2, 10)),
        ((25, 2, 10), (20, 2, 10)),
        ((20, 2, -10), (20, 2, 10)),
        ((25, 2, None), (25, 2, 12)),
        ((25, -2, None), (25, -2, -12)),
        ((20, 2, 0), (0, 2, 0)),
        ((None, 2, None), (None, 2, None)),
        ((-5, 2, None), (None, 2, None)),
        ((20, 0, 10), (0, 0, 10)),
        ((20, 0, None), (20, 0, None)),
        ((20, None, 10), (20, None, 10)),
        ((20, -2, 10), (-20, -2, 10)),
    ]
    rows = [("SO1", "P1", 1, 20240101, 20240105, 20240110, *inp) for inp, _ in cases]
    bronze = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    out = S.clean_sales(bronze).select("sls_sales", "sls_quantity", "sls_price").collect()
    assert [tuple(r) for r in out] == [want for _, want in cases]


def test_amount_overflow_fails(spark):
    bronze = spark.createDataFrame([("SO1", "P1", 1, 20240101, None, None, None, 2, 2147483647)],
                                   BRONZE["crm_sales_details"])
    with pytest.raises(Exception, match="overflow"):
        S.clean_sales(bronze).collect()


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (-1,), (5489,), (None,), (202401011,), (20230230,)], "d int")
    lenient = [r[0] for r in df.select(C.int_to_date("d", "null")).collect()]
    assert lenient == [D(2024, 2, 29), None, None, None, None, None, None]
    with pytest.raises(Exception, match="impossible date"):
        df.select(C.int_to_date("d", "error")).collect()
    assert [r[0] for r in df.where("d <> 20230230").select(C.int_to_date("d", "error")).collect()] == \
        [D(2024, 2, 29), None, None, None, None]


CUSTOMERS = [
    # (cst_id, key, first, last, marital, gender, created)
    (1, "AW1", "Ann", "Lee", "S", "F", D(2021, 1, 1)),
    (1, "AW1", "Ann", "Lee", "M", "F", D(2022, 6, 1)),
    (2, "AW2", "Bo", "Kim", "M", "M", None),
    (2, "AW2", "Bo", "Kim", "S", "M", D(2021, 3, 1)),
    (3, "AW3", "Cy", "Ng", "M", "F", D(2021, 5, 1)),
    (3, "AW3", "Cy", "Ng", "M", "F", D(2021, 5, 1)),
    (None, "AW9", "Di", "Ox", "S", "F", D(2020, 1, 1)),
    (None, "AW8", "Ed", "Po", "S", "M", D(2020, 2, 1)),
]


@pytest.mark.parametrize("rules,expected", [
    (R.AS_WRITTEN, {1: D(2021, 1, 1), 2: None, 3: D(2021, 5, 1), None: D(2020, 1, 1)}),
    (R.AS_DOCUMENTED, {1: D(2022, 6, 1), 2: D(2021, 3, 1), 3: D(2021, 5, 1), None: D(2020, 2, 1)}),
])
def test_customer_deduplication(spark, rules, expected):
    bronze = spark.createDataFrame(CUSTOMERS, BRONZE["crm_cust_info"])
    out = {r["cst_id"]: r["cst_create_date"] for r in S.clean_customers(bronze, rules).collect()}
    assert out == expected


def test_customer_ties_break_on_other_columns(spark):
    rows = [(5, "AW5", "Zed", "A", "S", "F", D(2021, 1, 1)), (5, "AW5", "Amy", "A", "S", "F", D(2021, 1, 1))]
    bronze = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    assert S.clean_customers(bronze).collect()[0]["cst_firstname"] == "Amy"


PRODUCTS = [
    (10, "BK-RD-R100", "Road", 5, "R", TS(2020, 1, 1), TS(2020, 12, 15)),
    (11, "BK-RD-R100", "Road", 5, "R", TS(2021, 1, 1), TS(2021, 12, 20)),
    (12, "BK-RD-R100", "Road", 5, "R", TS(2022, 1, 1), None),
    (13, "AC-XX-R100", "Road", 5, "R", TS(2023, 1, 1), TS(2023, 6, 30)),
]


@pytest.mark.parametrize("rules,expected", [
    (R.AS_WRITTEN, {10: D(2021, 12, 19), 11: None, 12: None, 13: None}),
    (R.AS_DOCUMENTED, {10: D(2020, 12, 31), 11: D(2021, 12, 31), 12: None, 13: None}),
])
def test_product_end_dates(spark, rules, expected):
    bronze = spark.createDataFrame(PRODUCTS, BRONZE["crm_prd_info"])
    out = S.clean_products(bronze, rules).collect()
    assert {r["prd_id"]: r["prd_end_dt"] for r in out} == expected
    assert {r["prd_key"] for r in out} == {"R100"}
    assert {r["cat_id"] for r in out} == {"BK_RD", "AC_XX"}


def test_single_value_rules(spark):
    one = spark.createDataFrame([(" Ann ",), ("Bob\t",), (None,)], "s string")
    assert [r[0] for r in one.select(C.trim_spaces("s")).collect()] == ["Ann", "Bob\t", None]

    codes = spark.createDataFrame([(" f",), ("Male",), (" ",), (None,), ("m ",)], "c string")
    assert [r[0] for r in codes.select(C.decode("c", R.CRM_GENDER)).collect()] == \
        ["Female", "n/a", "n/a", "n/a", "Male"]
    erp = spark.createDataFrame([(" female ",), ("m ",), (" ",), ("MALE",)], "c string")
    assert [r[0] for r in erp.select(C.decode("c", R.ERP_GENDER)).collect()] == ["Female", "Male", "n/a", "Male"]
    lines = spark.createDataFrame([("R ",), ("s",), (None,), (" T",), ("X",)], "c string")
    assert [r[0] for r in lines.select(C.decode("c", R.PRODUCT_LINE)).collect()] == \
        ["Road", "Other Sales", "n/a", "Touring", "n/a"]

    countries = spark.createDataFrame([(" us ",), ("de",), (" france ",), (" ",), (None,), ("FR",)], "c string")
    assert [r[0] for r in countries.select(C.standardize("c", R.COUNTRY_ALIASES)).collect()] == \
        ["United States", "Germany", "france", "n/a", "n/a", "FR"]

    keys = spark.createDataFrame([("BK-RD-R100-58",), ("AB-CD",), (None,)], "k string")
    assert [tuple(r) for r in keys.select(C.category_id("k"), C.key_tail("k")).collect()] == \
        [("BK_RD", "R100-58"), ("AB_CD", ""), (None, None)]

    cids = spark.createDataFrame([("NASAW1",), ("nasAW1",), ("AW1",), (" NASAW1",), ("NAS",)], "c string")
    assert [r[0] for r in cids.select(C.strip_prefix("c", "NAS")).collect()] == ["AW1", "AW1", "AW1", " NASAW1", ""]

    dashed = spark.createDataFrame([(" AW-00-1 ",), ("aw-1",)], "c string")
    assert [r[0] for r in dashed.select(C.remove_separators("c")).collect()] == ["AW001", "aw1"]

    births = spark.createDataFrame([(D(2026, 1, 1),), (D(2025, 12, 31),), (D(1916, 2, 10),)], "b date")
    assert [r[0] for r in births.select(C.null_after("b", R.DEFAULT_AS_OF)).collect()] == \
        [None, D(2025, 12, 31), D(1916, 2, 10)]


def test_padding_tests(spark):
    df = spark.createDataFrame([(" a",), ("a ",), (None,), ("\ta",), ("   ",)], "s string")
    leading = [r[0] for r in df.select(F.coalesce(C.starts_padded("s"), F.lit(False))).collect()]
    both = [r[0] for r in df.select(F.coalesce(C.padded_either_end("s"), F.lit(False))).collect()]
    assert leading == [True, False, False, False, False]
    assert both == [True, True, False, False, True]


def test_demographics_and_locations(spark):
    demo = spark.createDataFrame([("NASAW1", D(2999, 1, 1), " female "), ("AW2", D(1916, 2, 10), None)],
                                 BRONZE["erp_cust_az12"])
    assert [tuple(r) for r in S.clean_demographics(demo).collect()] == \
        [("AW1", None, "Female"), ("AW2", D(1916, 2, 10), "n/a")]
    loc = spark.createDataFrame([("AW-00011000", " USA "), (" aw-1 ", None)], BRONZE["erp_loc_a101"])
    assert [tuple(r) for r in S.clean_locations(loc).collect()] == \
        [("AW00011000", "United States"), ("aw1", "n/a")]


def test_calendar_dates_of_every_day_and_month_number(spark):
    numbers = [y * 10_000 + m * 100 + d for y in (1000, 1582, 1900, 2000, 2023, 2024, 9999) for m in range(14) for d in range(33)]

    def expected(n):
        try:
            return dt.date(n // 10_000, n // 100 % 100, n % 100)
        except ValueError:
            return None

    others = [None, 0, -1, 2024010, 202401010, -20240101]
    rows = spark.createDataFrame([(n,) for n in [*numbers, *others]], "d int").select("d", C.calendar_date("d")).collect()
    assert len(rows) == len(numbers) + len(others)
    assert all(got == (expected(n) if n in set(numbers) else None) for n, got in rows)


def test_cleaning_of_sales_is_compiled(spark, capsys):
    """The JVM interprets methods of 8,000 bytes and more, which makes cleaning several times slower."""
    sales = spark.range(9).select(*(F.col("id").cast("string" if c in ("sls_ord_num", "sls_prd_key") else "int").alias(c)
                                    for c in SALES_COLUMNS))
    amounts = C.derived_price("sls_price", C.repaired_amount("sls_sales", "sls_quantity", "sls_price"), "sls_quantity")
    for df in (S.clean_sales(sales, R.Rules(on_invalid_date="null")), sales.select(amounts)):
        df.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000
