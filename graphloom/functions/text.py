"""Column expressions for the headerless tab-separated text formats.

Formats (fields joined by tabs, an empty field is null):

* crawl feed: asin, title, maker, price, rating, raters, links as `{(a),(b)}`
* node file: the first six crawl fields
* edge file: from, to
* cluster file: cluster id, size, members as `{(asin,title),...}`

The formats have no quoting, so a tab, CR or LF inside a value would break a
line; writers check for them.  All expressions are native Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's str.strip() white space: Unicode White_Space plus the separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER = r"^[+-]?\d+\z"
BREAKS_LINE = r"[\t\r\n]"


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (as Python's str.strip)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def parse_double(c: Column) -> Column:
    """The field as a double only if the whole field is a decimal number, else null."""
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_int(c: Column) -> Column:
    """The field as an int only if the whole field is an integer that fits, else null."""
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def format_double(c: Column) -> Column:
    """Shortest round-trip decimal with at least one digit after the point (12.5, 1.0).

    Spark writes very large and very small doubles in E notation (1.0E7);
    those are rewritten as plain decimals from their digits and exponent.
    """
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 1)
    digits = F.concat(
        F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 2),
        F.regexp_replace(F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 3), "0+$", ""),
    )
    exp = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 4).try_cast("int")
    width = F.greatest(F.length(digits), exp + 1)
    padded = F.rpad(digits, width, "0")
    int_part = F.substr(padded, F.lit(1), exp + 1)
    frac_part = F.substr(padded, exp + 2)
    positive = F.concat(sign, int_part, F.lit("."), F.when(frac_part == "", "0").otherwise(frac_part))
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(c.isNull(), F.lit(None)).when(mant != "", plain).otherwise(s)


def join_fields(*cols: Column) -> Column:
    return F.concat_ws("\t", *cols)


def serialize(c: Column, dtype: T.DataType, top: bool = True) -> Column:
    """Text form of a value of any type, built from its Spark type.

    Text as it is, doubles as shortest round-trip decimals, integers plainly,
    a list as a bag `{(a),(b)}` (a list of structs as `{(a,b),(c,d)}`), a
    struct as a tuple `(a,b)`, a map as `[k#v,...]`; a null is empty.
    """
    if isinstance(dtype, T.StringType):
        out = c
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = format_double(c.cast("double"))
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        out = c.cast("long").cast("string")
    elif isinstance(dtype, T.ArrayType):
        elem = dtype.elementType

        def one(x):
            text = serialize(x, elem, top=False)
            return text if isinstance(elem, T.StructType) else F.concat(F.lit("("), text, F.lit(")"))

        out = F.concat(F.lit("{"), F.array_join(F.transform(c, one), ","), F.lit("}"))
    elif isinstance(dtype, T.StructType):
        parts = [serialize(c[f.name], f.dataType, top=False) for f in dtype.fields]
        out = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    elif isinstance(dtype, T.MapType):
        def entry(e):
            key = serialize(e["key"], dtype.keyType, top=False)
            return F.concat(key, F.lit("#"), serialize(e["value"], dtype.valueType, top=False))

        out = F.concat(F.lit("["), F.array_join(F.transform(F.map_entries(c), entry), ","), F.lit("]"))
    else:
        out = c.cast("string")
    return F.coalesce(out, F.lit(""))


def text_leaves_break(c: Column, dtype: T.DataType) -> Column:
    """True when any text inside the value (at any depth) holds a tab, CR or LF."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(c.rlike(BREAKS_LINE), F.lit(False))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(c, lambda x: text_leaves_break(x, dtype.elementType)), F.lit(False))
    if isinstance(dtype, T.StructType):
        tests = [text_leaves_break(c[f.name], f.dataType) for f in dtype.fields]
        out = F.lit(False)
        for t in tests:
            out = out | t
        return out
    if isinstance(dtype, T.MapType):
        return F.coalesce(
            F.exists(
                F.map_entries(c),
                lambda e: text_leaves_break(e["key"], dtype.keyType) | text_leaves_break(e["value"], dtype.valueType),
            ),
            F.lit(False),
        )
    return F.lit(False)


def delimited_line(df, fields, sep: str = "\t") -> Column:
    """The chosen fields of a row serialized in order and joined by `sep`."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(sep, *[serialize(F.col(name), schema[name]) for name in fields])


def row_breaks_line(df, fields) -> Column:
    """True when any chosen field holds a tab, CR or LF in any of its text."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    out = F.lit(False)
    for name in fields:
        out = out | text_leaves_break(F.col(name), schema[name])
    return out


CRAWL_FIELDS = ("asin", "title", "maker", "price", "rating", "raters", "links")
NODE_FIELDS = CRAWL_FIELDS[:6]


def crawl_line(df) -> Column:
    """The crawl feed line of a record: asin, title, maker, price, rating, raters, links."""
    return delimited_line(df, CRAWL_FIELDS)


def node_line(df) -> Column:
    """The node file line: asin, title, maker, price, rating, raters."""
    return delimited_line(df, NODE_FIELDS)


def strip_cr(c: Column) -> Column:
    """Remove one trailing CR."""
    return F.regexp_replace(c, "\r\\z", "")


def nth_field(fields: Column, n: int) -> Column:
    """Field n (1-based) of a split line; missing or empty is null."""
    v = F.get(fields, n - 1)
    return F.when(v != "", v)


def parse_links_bag(c: Column) -> Column:
    """`{}` is [], `{(x1),(x2),...}` is [x1, x2, ...] ('()' is ''), any other shape null."""
    shaped = c.rlike(r"^\{\([^()]*\)(,\([^()]*\))*\}\z")
    inner = F.regexp_extract(c, r"(?s)^\{\((.*)\)\}\z", 1)
    return F.when(c == "{}", F.array().cast("array<string>")).when(shaped, F.split(inner, r"\),\(", -1))


def parse_items_bag(c: Column) -> Column:
    """`{}` is [], `{(...),(...)}` cut at each '),(' into (asin, title) items, else null.

    In each element asin is the text before its first ',' and title the rest
    ('' if nothing follows; null if the element has no ',').
    """
    inner = F.regexp_extract(c, r"(?s)^\{\((.*)\)\}\z", 1)
    elements = F.split(inner, r"\),\(", -1)
    items = F.transform(
        elements,
        lambda e: F.struct(
            F.when(F.instr(e, ",") > 0, F.substring_index(e, ",", 1)).otherwise(e).alias("asin"),
            F.when(F.instr(e, ",") > 0, F.substr(e, F.instr(e, ",") + 1)).alias("title"),
        ),
    )
    shaped = c.rlike(r"(?s)^\{\(.*\)\}\z")
    empty = F.array().cast("array<struct<asin:string,title:string>>")
    return F.when(c == "{}", empty).when(shaped, items)
