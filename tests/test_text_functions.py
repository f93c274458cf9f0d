"""Hand-derived cases for the cleaning expressions."""

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import text as T


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("total,size", [(0, 0), (36, 36), (37, 72), (73, 108)])
def test_listing_url_rounds_up_to_page_size(spark, total, size):
    df = spark.createDataFrame([("u", total)], "url string, total long")
    got = df.select(T.listing_url("url", "total").alias("r")).first()["r"]
    assert got == f"u?page-size={size}"


@pytest.mark.parametrize("text,want", [
    ("$19.99 $29.99", "19.99"), ("$1,299.00", "299.00"), ("19,99", "19"), ("$9", None),
    ("$ 24.99", "24.99"),
])
def test_price_token(spark, text, want):
    assert one(spark, T.price_token, text) == want


def test_split_lines_drops_only_empty_strings(spark):
    assert one(spark, T.split_lines, "a\n \n\nb") == ["a", " ", "b"]


@pytest.mark.parametrize("article,style,color", [("0000042003", "0000042", "003"), ("ab", "", "ab")])
def test_sku_split(spark, article, style, color):
    assert one(spark, T.style_id, article) == style
    assert one(spark, T.color_id, article) == color


def test_name_colour_fit(spark):
    assert one(spark, T.normalize_name, "\n\t Slim  Jeans \n") == "slim__jeans"
    assert one(spark, T.normalize_name, "Slim Jeans\r") == "slim_jeans\r"
    assert one(spark, T.normalize_color, "Light blue/Washed") == "light_blue_washed"
    assert one(spark, T.normalize_color, " Dark denim blue") == "_dark_denim_blue"
    assert one(spark, T.normalize_fit, "Slim fit") == "slim_fit"
    assert one(spark, T.normalize_fit, None) is None


@pytest.mark.parametrize("text,number,model", [
    ("1870cm", "870", None), ("Size 31/32", None, "31/32"), (None, None, None),
    ("Height 187cm/6ft2, size 31/32", "187", "31/32"), ("Height 180cm, size M", "180", None),
])
def test_size_fields(spark, text, number, model):
    assert one(spark, T.size_number, text) == number
    assert one(spark, T.size_model, text) == model


@pytest.mark.parametrize("composition,shares", [
    ("Cotton 100%", (1.0, None, None, None)),
    ("Cotton 98%, Spandex 2%", (0.98, None, 0.02, None)),
    ("Cotton 90%, Elasterell-P 8%, Spandex 2%", (0.9, None, 0.02, 0.08)),
    ("Cotton 70%, Polyester 20%, Modal 8%, Spandex 2%", (0.7, 0.2, 0.02, None)),
    ("Lyocell 50%, Modal 30%, Cotton 20%", (None, None, None, None)),
    ("Cotton 98.5%, Spandex 1.5%", (0.98, None, 0.01, None)),
    ("Cotton 99%,Spandex 1%", (0.99, None, 0.01, None)),
    (None, (None, None, None, None)),
])
def test_material_slots(spark, composition, shares):
    df = spark.createDataFrame([(composition,)], "c string")
    row = df.select(*[T.material_share("c", m).alias(m) for m in T.MATERIAL_SLOTS]).first()
    assert tuple(row) == pytest.approx(shares) if any(shares) else tuple(row) == shares


def test_part_labels_removed_in_order_case_sensitive(spark):
    assert one(spark, T.strip_part_labels, "Shell: Cotton 99%, Spandex 1%") == "Cotton 99%, Spandex 1%"
    assert one(spark, T.strip_part_labels, "Pocket lining: Polyester 65%") == "Polyester 65%"
    assert one(spark, T.strip_part_labels, "Pocket Lining: Cotton 100%") == "Pocket Cotton 100%"


def test_run_slot_and_stamps(spark):
    df = spark.createDataFrame([("2025-03-03 09:20:53",), ("2025-03-03 20:00:00",), ("bad",)], "s string")
    rows = df.select(T.run_slot(T.stamp_to_ts("s")).alias("slot"),
                     T.stamp_to_run_id("s").alias("rid")).collect()
    assert [r.rid for r in rows] == [20250303092053, 20250303200000, None]
    assert [str(r.slot) for r in rows] == ["2025-03-03 00:00:00", "2025-03-03 12:00:00", "None"]


@pytest.mark.parametrize("value,article,run_id", [
    ("0123456789", True, None),
    ("0123456789\n", False, None),
    ("2025-03-17 12:00:00", False, 20250317120000),
    ("2025-03-17 12:00:00\n", False, None),
])
def test_whole_value_patterns_reject_a_trailing_newline(spark, value, article, run_id):
    assert one(spark, T.is_article_number, value) is article
    assert one(spark, T.stamp_to_run_id, value) == run_id
    assert (one(spark, T.stamp_to_ts, value) is None) == (run_id is None)
