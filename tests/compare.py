"""Order-free comparison of Spark results with reference rows."""

import datetime
import decimal
import math


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(actual, expected, label=""):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; "
                             f"missing {missing}; unexpected {extra}")


def assert_matches_sql(df, con, sql, label=""):
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols), label)
