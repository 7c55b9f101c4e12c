"""String helpers that run as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Go's unicode.IsSpace accepts (the Unicode White_Space set):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; inner white space stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(UNICODE_WHITESPACE))


def uuid_like_id(*parts: Column) -> Column:
    """A deterministic id shaped like a UUID, from the md5 of the given parts.

    The same parts always give the same id, so a replay assigns the ids it
    assigned before.
    """
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def compute_once(df, columns: dict, keep=None):
    """Add ``columns`` to ``df``, each expression evaluated exactly once per row.

    The expressions come out of a one-element ``inline`` generator. The
    optimizer cannot push a later filter below a generator, so it cannot copy
    an expensive parse into every branch of a derived condition, which it
    would otherwise do when it rewrites a projection into a filter.
    """
    keep = df.columns if keep is None else keep
    packed = F.array(F.struct(*[F.col(c) for c in keep],
                              *[expr.alias(name) for name, expr in columns.items()]))
    return df.select(F.inline(packed))
