"""Column expressions for cleaning scraped text.

Every function maps Columns to a Column built from Spark's own functions, so
all of them run inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items per listing request; the full listing is asked for in one page whose
# size is the announced total rounded up to a multiple of this.
LISTING_PAGE_SIZE = 36

# Price text rule: the first number of at least two digits, optionally with
# one '.' inside.  Thousands separators are not understood ('$1,299.00' reads
# as 299.00) and a single digit ('$9') gives no price.
PRICE_TOKEN_PATTERN = "[0-9]+[.]?[0-9]+"

# Section labels removed from composition lines, in this order, case-sensitive.
PART_LABELS = ["Pocket: ", "Pocket lining: ", "Shell: ", "Lining: "]

# Where each material is looked for: its case-sensitive word and the 0-based
# comma-separated slots of the composition line that are searched, in order.
MATERIAL_SLOTS = {
    "cotton": ("Cotton", [0, 1]),
    "polyester": ("Polyester", [0, 1]),
    "spandex": ("Spandex", [1, 2, 3]),
    "elasterell": ("Elasterell-P", [1]),
}

# Listing and product page URLs of the monitored shop.
SHOP_BASE_URL = "https://www2.shop.example/en_us/"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def listing_url(url, total) -> Column:
    """Category URL plus ``?page-size=N``, N the total rounded up to 36s."""
    size = (F.ceil(_c(total) / F.lit(float(LISTING_PAGE_SIZE))) * LISTING_PAGE_SIZE).cast("long")
    return F.when(_c(total).isNotNull(),
                  F.concat(_c(url), F.lit("?page-size="), size.cast("string")))


def product_url(article, base: str = SHOP_BASE_URL) -> Column:
    """Product page URL of an article number."""
    return F.concat(F.lit(base + "productpage."), _c(article), F.lit(".html"))


def url_article(url) -> Column:
    """Article number written in a product page URL, or null."""
    return F.nullif(F.regexp_extract(_c(url), r"productpage\.([^/?#]*)\.html", 1), F.lit(""))


def price_token(text) -> Column:
    """First number of at least two digits in a price text, as text."""
    return F.regexp_substr(_c(text), F.lit(PRICE_TOKEN_PATTERN))


def price_cast(text) -> Column:
    """Price text as a double; null when it is not a number."""
    return _c(text).try_cast("double")


def split_lines(text) -> Column:
    """Split at newlines and drop empty strings; nothing is trimmed."""
    return F.array_remove(F.split(_c(text), "\n"), "")


def strip_part_labels(text) -> Column:
    """Remove the section labels of a composition line, in their fixed order."""
    out = _c(text)
    for label in PART_LABELS:
        out = F.replace(out, F.lit(label), F.lit(""))
    return out


def style_id(article) -> Column:
    """Article number without its last three characters."""
    a = _c(article)
    return F.substring(a, F.lit(1), F.greatest(F.length(a) - 3, F.lit(0)))


def color_id(article) -> Column:
    """Last three characters of an article number."""
    return F.right(_c(article), F.lit(3))


def normalize_name(text) -> Column:
    """Trim newline, tab and space at both ends, spaces to '_', lower case."""
    return F.lower(F.translate(F.btrim(_c(text), F.lit("\n\t ")), " ", "_"))


def normalize_color(text) -> Column:
    """Spaces and '/' to '_', lower case; nothing is trimmed."""
    return F.lower(F.translate(_c(text), " /", "__"))


def normalize_fit(text) -> Column:
    """Spaces to '_', lower case; nothing is trimmed."""
    return F.lower(F.translate(_c(text), " ", "_"))


def size_number(text) -> Column:
    """Model height: the first three digits directly followed by 'cm'."""
    return F.nullif(F.regexp_extract(_c(text), "([0-9]{3})cm", 1), F.lit(""))


def size_model(text) -> Column:
    """Waist/inseam: the first 'digits/digits'."""
    return F.regexp_substr(_c(text), F.lit("[0-9]+/[0-9]+"))


def composition_slots(text) -> Column:
    """Composition line split at commas, untrimmed."""
    return F.split(_c(text), ",")


def pick_slot(slots, word: str, positions) -> Column:
    """The first of the given slots that contains ``word`` (case-sensitive)."""
    s = _c(slots)
    return F.coalesce(*[F.when(F.get(s, p).contains(word), F.get(s, p)) for p in positions])


def percent_to_fraction(slot) -> Column:
    """First integer in a slot divided by 100: 'Cotton 98.5%' gives 0.98."""
    return F.regexp_substr(_c(slot), F.lit("[0-9]+")).try_cast("double") / F.lit(100.0)


def material_share(composition, material: str) -> Column:
    """Row-level share of one material read by the fixed-slot rule."""
    word, positions = MATERIAL_SLOTS[material]
    return percent_to_fraction(pick_slot(composition_slots(composition), word, positions))


def run_stamp(run_ts) -> Column:
    """Run time as the crawler stamp text 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(_c(run_ts), "yyyy-MM-dd HH:mm:ss")


def run_id(run_ts) -> Column:
    """History partition value: the run time as a yyyyMMddHHmmss number."""
    return F.date_format(_c(run_ts), "yyyyMMddHHmmss").cast("long")


# Java regex: \z is the very end; $ would also accept a final newline.
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def stamp_to_run_id(stamp) -> Column:
    """Digits of a 'yyyy-MM-dd HH:mm:ss' stamp as a number; null otherwise."""
    s = _c(stamp)
    return F.when(s.rlike(STAMP_PATTERN), F.regexp_replace(s, "[^0-9]", "").try_cast("long"))


def stamp_to_ts(stamp) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' stamp as a timestamp; null otherwise."""
    s = _c(stamp)
    parsed = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(s.rlike(STAMP_PATTERN), parsed)


def run_slot(ts) -> Column:
    """A time floored to 00:00 or 12:00 of its day."""
    t = _c(ts)
    day = F.date_trunc("day", t).cast("timestamp_ntz")
    return F.when(F.hour(t) >= 12, day + F.expr("INTERVAL 12 HOURS")).otherwise(day)


def is_article_number(article) -> Column:
    """Exactly ten ASCII digits."""
    return F.coalesce(_c(article).rlike(r"^[0-9]{10}\z"), F.lit(False))
